"""Deterministic surrogate ids derived from row position, stable across reruns and incremental loads."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from scanledger.workspace import stage

# An id is a hash slot of this many bits, followed by the low bits of the row number.
SLOT_BITS = 47
_NUMBER_BITS = 16
_SIGN = -(1 << 63)


def with_position_ids(
    rows: DataFrame,
    keys: Sequence[str],
    number_col: str,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Add a negative ``id`` that is unique per combination of the non-null ``keys`` and ``number_col``.

    A 64-bit hash per row would collide among billions of rows. Instead, each range of 65,536 numbers
    within a key is hashed to a slot. On a collision, the range that sorts first keeps the slot and the
    other is rehashed. Only those few reassignments are joined back to the rows. If the ``previous``
    result is given, its ranges keep their slots regardless of new data.
    """
    columns, range_key = rows.columns, [*keys, "_run"]
    rows = rows.withColumn("_run", shiftright(number_col, _NUMBER_BITS))

    def hash_slot(attempt: int) -> Column:
        return shiftrightunsigned(xxhash64(*range_key, lit(attempt)), 64 - SLOT_BITS)

    slots = rows.select(*range_key, lit(None).cast("long").alias("held"))
    if previous is not None:
        previous_slot = shiftright(col("id").bitwiseXOR(_SIGN), _NUMBER_BITS)
        slots = slots.union(
            previous.filter("id < 0").select(
                *keys, shiftright(number_col, _NUMBER_BITS), previous_slot
            )
        )
    slots = slots.groupBy(*range_key).agg(F.min("held").alias("held"))
    slots = slots.withColumns(
        {"_slot": coalesce("held", hash_slot(1)), "tries": isnull("held").cast("int")}
    )

    for attempt in count(2):
        needs_rehash = (
            row_number().over(Window.partitionBy("_slot").orderBy("tries", *range_key))
            > 1
        )
        slots = stage(slots.withColumn("has_lost", needs_rehash))
        reassigned = slots.filter(col("has_lost") | (col("_slot") != hash_slot(1)))
        has_collisions = reassigned.agg(bool_or("has_lost")).first()[0]
        if not has_collisions:
            break
        rehashed = slots.filter("has_lost").withColumns(
            {"_slot": hash_slot(attempt), "tries": lit(attempt)}
        )
        slots = slots.filter("NOT has_lost").union(rehashed)

    slot = hash_slot(1)
    if has_collisions is not None:
        rows = rows.join(reassigned.select(*range_key, "_slot"), range_key, "left")
        slot = coalesce("_slot", slot)
    low_bits = col(number_col).cast("long").bitwiseAND((1 << _NUMBER_BITS) - 1)
    packed = shiftleft(slot, _NUMBER_BITS).bitwiseOR(low_bits).bitwiseOR(_SIGN)
    return rows.select(*columns, packed.alias("id"))
