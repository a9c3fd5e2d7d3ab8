"""Stateful sinks backed by stored tables. Each accepts micro-batches in any order and exposes a result.

State is partitioned by month or hash bucket, and a batch reads only the partitions that its rows belong to.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode_outer,
    lit,
    max_by,
    pmod,
    replace,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scanledger.functions.aggregates import first_by, sum_money, total
from scanledger.functions.dates import month_label, month_number
from scanledger.operators.joins import skew_aware_join, union_all
from scanledger.operators.ocr import aggregate_page_text
from scanledger.operators.purchases import (
    get_latest_invoice_headers,
    aggregate_invoice_totals,
    cast_line_numerics,
)
from scanledger.schemas import MONEY, MONEY_TOTAL, TABLE_SCHEMAS, to_ddl
from scanledger.sources.stores import ParquetStore
from scanledger.streaming.runner import StreamTable
from scanledger.workspace import checkpoint

# Number of hash buckets for state that is looked up by key.
NUM_BUCKETS = 64


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), NUM_BUCKETS)


def _filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the stored rows whose key is in the batch. For a small batch, they are scanned but not shuffled."""
    return skew_aware_join(
        stored_df, batch_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


class MonthlySpend:
    """Maintains running totals per supplier and month. Batches are aggregated per invoice before the header join."""

    def __init__(self, store: ParquetStore, facture: DataFrame):
        self.facture = facture
        self.totals = StreamTable(
            store,
            "supplier_monthly_spend",
            "fournisseur string, mois string, line_count bigint, qte bigint,"
            f" montant {MONEY_TOTAL}, last_loaded_at timestamp_ntz",
            part_of=zeroifnull(replace("mois", lit("-")).cast("int")),
        )

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        invoices = checkpoint(
            aggregate_invoice_totals(lines, F.max("loaded_at").alias("last_loaded_at"))
        )
        headers = get_latest_invoice_headers(
            _filter_by_batch_keys(self.facture, invoices, ["num_facture"])
        )
        increments = checkpoint(
            invoices.join(headers, "num_facture", "left").withColumn(
                "mois", month_label(col("date"))
            )
        )
        months = self.totals.parts_of(increments)
        combined = union_all([self.totals.read(months), increments])
        totals = combined.groupBy("fournisseur", "mois").agg(
            total("line_count").alias("line_count"),
            total("qte").alias("qte"),
            sum_money().alias("montant"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        self.totals.replace(totals, batch_id, months)

    def result(self) -> DataFrame:
        return self.totals.read()


class ResumeAssembly:
    """Emits each CV once all its pages have arrived. Only the pages of incomplete CVs are buffered."""

    KEY = ["fichier", "page_count"]

    def __init__(self, store: ParquetStore):
        self.waiting = StreamTable(
            store,
            "waiting_cv_pages",
            to_ddl(TABLE_SCHEMAS["cv_pages"]),
            _hash_bucket("fichier"),
        )
        self.released = StreamTable(
            store,
            "whole_cvs",
            "fichier string, page_count int, completed_at timestamp_ntz, failed boolean, text string",
            part_of=_hash_bucket("fichier"),
        )

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        valid_pages = pages.filter(col("page_no").between(1, col("page_count")))
        buckets = self.waiting.parts_of(valid_pages)
        pending_pages = valid_pages.unionByName(self.waiting.read(buckets))
        emitted_keys = _filter_by_batch_keys(
            self.released.read(buckets).select(*self.KEY), valid_pages, self.KEY
        )
        pending_pages = checkpoint(
            pending_pages.distinct().join(emitted_keys, self.KEY, "left_anti")
        )
        has_errors = count("error") > 0
        completed = (
            pending_pages.groupBy(*self.KEY)
            .agg(
                F.max("received_at").alias("completed_at"),
                has_errors.alias("failed"),
                when(~has_errors, aggregate_page_text(" ")).alias("text"),
                size(collect_set("page_no")).alias("arrived"),
            )
            .filter("arrived = page_count")
            .drop("arrived")
        )
        self.released.append(completed, batch_id)
        self.waiting.replace(
            skew_aware_join(
                pending_pages, completed.select(*self.KEY), self.KEY, "left_anti"
            ),
            batch_id,
            buckets,
        )

    def result(self) -> DataFrame:
        return self.released.read()


class InvoiceDeliveries:
    """Tracks each invoice's latest delivery. A delivery is an invoice's distinct rows with the same ``batch_id``.

    A micro-batch re-aggregates only the affected deliveries and appends them to a changelog. Reads
    select the latest delivery per invoice, and superseded ones are dropped during compaction.
    """

    DELIVERY = ["num_facture", "batch_id"]

    def __init__(self, store: ParquetStore):
        common_ddl = "num_facture string, batch_id bigint, loaded_at timestamp_ntz, fournisseur string"
        self.seen = StreamTable(
            store,
            "delivered_rows",
            f"{common_ddl}, line_no int, montant {MONEY}",
            _hash_bucket("batch_id"),
        )
        self.changes = StreamTable(
            store,
            "live_invoices",
            f"{common_ddl}, line_count bigint, montant {MONEY_TOTAL}",
        )

    def apply(self, staged_lines: DataFrame, micro_batch_id: int) -> None:
        lines = cast_line_numerics(staged_lines.filter(col("num_facture").isNotNull()))
        self.seen.append(lines, micro_batch_id)
        deliveries = (
            _filter_by_batch_keys(
                self.seen.read(self.seen.parts_of(lines)), lines, self.DELIVERY
            )
            .distinct()
            .groupBy(*self.DELIVERY)
            .agg(
                F.max("loaded_at").alias("loaded_at"),
                first_by("fournisseur", "line_no"),
                count("*").alias("line_count"),
                sum_money().alias("montant"),
            )
        )
        self.changes.append(
            self._newest(deliveries), micro_batch_id, reduce=self._newest
        )

    def result(self) -> DataFrame:
        return self._newest(self.changes.read())

    @staticmethod
    def _newest(deliveries: DataFrame) -> DataFrame:
        # Deliveries are append-only, so the highest line count identifies a delivery's latest version.
        latest = max_by(
            struct(*deliveries.columns), struct("loaded_at", "batch_id", "line_count")
        )
        return (
            deliveries.groupBy("num_facture")
            .agg(latest.alias("newest"))
            .select("newest.*")
        )


class LineMatching:
    """Joins purchase lines to the invoice headers loaded within a day of them, regardless of arrival order.

    The input is a single stream of both, in which headers have a null ``id``. A line remains unmatched
    until a matching header arrives, however late.
    """

    REACH = timedelta(days=1)

    def __init__(self, store: ParquetStore):
        month = zeroifnull(month_number(col("day")))
        common_ddl = (
            "num_facture string, loaded_at timestamp_ntz, day date, batch bigint"
        )
        matched_ddl = "id bigint, header_loaded_at timestamp_ntz, fournisseur string, num_facture string"
        self.lines = StreamTable(
            store, "arrived_lines", f"id bigint, {common_ddl}", month
        )
        self.headers = StreamTable(
            store, "arrived_headers", f"fournisseur string, {common_ddl}", month
        )
        self.matched = StreamTable(store, "matched_lines", matched_ddl)
        self.unmatched = StreamTable(
            store, "unmatched_lines", "id bigint, num_facture string, day date", month
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumns(
            {
                "day": col("loaded_at").cast("date"),
                "batch": lit(batch_id).cast("bigint"),
            }
        )
        new_lines = tagged_df.filter(col("id").isNotNull()).drop("fournisseur")
        is_new = col("batch") == batch_id
        self.lines.append(new_lines, batch_id)
        self.headers.append(
            tagged_df.filter(col("id").isNull() & col("num_facture").isNotNull()),
            batch_id,
        )

        months = self.lines.parts_of(self._with_days_in_reach(tagged_df))
        # Deduplicate headers to their earliest batch, so a redelivered header is never matched twice.
        headers = (
            _filter_by_batch_keys(self.headers.read(months), tagged_df, ["num_facture"])
            .groupBy(
                "num_facture",
                col("loaded_at").alias("header_loaded_at"),
                "day",
                "fournisseur",
            )
            .agg(F.min("batch").alias("batch"))
        )
        old_lines = self.lines.read(months).filter(~is_new)
        matches = checkpoint(
            self._match(new_lines, headers).union(
                self._match(old_lines, headers.filter(is_new))
            )
        )
        self.matched.append(matches, batch_id)

        pending_lines = self.unmatched.read(months).union(
            new_lines.select("id", "num_facture", "day")
        )
        self.unmatched.replace(
            pending_lines.join(matches.select("id"), "id", "left_anti"),
            batch_id,
            months,
        )

    def result(self) -> DataFrame:
        return union_all([self.matched.read(), self.unmatched.read().drop("day")])

    def _with_days_in_reach(self, df: DataFrame) -> DataFrame:
        days = sequence(
            date_sub("day", self.REACH.days), date_add("day", self.REACH.days)
        )
        return df.withColumn("day", explode_outer(days))

    def _match(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """Range-join lines to headers. The day is part of the join key to limit fan-out on reused invoice numbers."""
        header_time = col("header_loaded_at")
        return (
            lines.join(self._with_days_in_reach(headers), ["num_facture", "day"])
            .filter(
                col("loaded_at").between(
                    header_time - lit(self.REACH), header_time + lit(self.REACH)
                )
            )
            .select("id", "header_loaded_at", "fournisseur", "num_facture")
        )
