"""Generic table cleaning: column names, types, ordinal encoding, and duplicate or incomplete rows."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, isnan, lit, lower, nullifzero, trim

from scanledger.functions.expressions import any_of, exact_column
from scanledger.schemas import Schema

# Skill levels in ascending order. Each level is encoded as its 1-based position.
SKILL_LEVELS = ("weak", "average", "strong")


def tidy_name(name: str) -> str:
    """Trim a column name and replace spaces with underscores, preserving case."""
    return name.strip().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with `tidy_name`. Raise ValueError if the results collide, ignoring case as Spark does."""
    names = [tidy_name(name) for name in df.columns]
    collisions = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if collisions:
        raise ValueError(f"Column names collide once tidied: {collisions}")
    return df.toDF(*names)


def encode_ordinal(text: Column, levels: Sequence[str] = SKILL_LEVELS) -> Column:
    """Return the 1-based position of the trimmed text in ``levels``, ignoring case, or null if not found."""
    position = array_position(
        lit([level.lower() for level in levels]), lower(trim(text))
    )
    return nullifzero(position).cast("int")


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns (all by default) except those in ``drop``. Unknown names raise ValueError."""
    keep = df.columns if keep is None else keep
    _require_columns(df, [*keep, *drop])
    return df.select(*(exact_column(name) for name in keep if name not in drop))


def conform_schema(
    df: DataFrame, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Select, order and cast columns to match ``schema``.

    Values that cannot be cast become null. A missing column raises ValueError unless it is ``optional``.
    """
    if df.dtypes == list(schema.items()):
        return df
    _require_columns(df, [name for name in schema if name not in optional])
    missing = _missing_columns(df, schema)
    return df.select(
        *(
            (lit(None) if name in missing else exact_column(name))
            .try_cast(data_type)
            .alias(name)
            for name, data_type in schema.items()
        )
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop the rows with a null or NaN in any column."""
    null_checks = [exact_column(name).isNull() for name in df.columns]
    nan_checks = [
        isnan(exact_column(name))
        for name, data_type in df.dtypes
        if data_type in ("float", "double")
    ]
    return df.filter(~any_of([*null_checks, *nan_checks]))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows across all columns."""
    return df.dropDuplicates()


def encode_levels(df: DataFrame, level_columns: Sequence[str]) -> DataFrame:
    """Replace each level column with its ordinal encoding, appended as ``<name>_Level``."""
    encoded_columns = {
        f"{name}_Level": encode_ordinal(exact_column(name)) for name in level_columns
    }
    return project_columns(df.withColumns(encoded_columns), drop=level_columns)


def clean_table(df: DataFrame, level_columns: Sequence[str]) -> DataFrame:
    """Normalize column names, encode the level columns, and drop incomplete and duplicate rows.

    Rows are compared after encoding, so "Weak" and " weak" are duplicates. Rows with an unknown level are dropped.
    """
    return drop_duplicate_rows(
        drop_incomplete(encode_levels(normalize_column_names(df), level_columns))
    )


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return up to ``num_rows`` rows. The result is deterministic only if ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def _missing_columns(df: DataFrame, names: Collection[str]) -> list[str]:
    existing = {name.lower() for name in df.columns}
    return [name for name in names if name.lower() not in existing]


def _require_columns(df: DataFrame, names: Collection[str]) -> None:
    if missing := _missing_columns(df, names):
        raise ValueError(f"Missing columns {missing}; the table has {df.columns}")
