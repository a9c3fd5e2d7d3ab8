"""Query plan and partitioning properties that results on small inputs would not reveal."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from scanledger import workspace
from scanledger.operators import (
    images,
    invoice_mining,
    product_sets,
    ranking,
    similarity,
)
from scanledger.operators.joins import skew_aware_join, tiled_join
from scanledger.operators.pages import PAGES_PER_SECTION, split_pages
from scanledger.plans import analysis, dashboard, quality, resumes, scans
from scanledger.session import build_object_store_settings
from scanledger.sources.inputs import (
    fetch_scans,
    read_pages,
    read_pdfs,
    read_scan_listing,
    read_table,
)
from tests.support import collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skew_aware_join_splits_hot_key_but_plain_join_does_not(
    spark, configure, plan_of
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        {f"spark.sql.adaptive.{name}": "10k" for name in size_settings}
        | {"spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS load"
    )
    lookup_df = spark.range(500).groupBy((col("id") * 2).alias("key")).count()
    for joined_df, is_split in (
        (skew_aware_join(df, lookup_df, "key"), True),
        (df.join(lookup_df, "key"), False),
    ):
        result_df = joined_df.agg(F.max("load"), F.sum("count"))
        result_df.collect()
        assert ("skew=true" in plan_of(result_df)) == is_split


def test_ranking_distributes_single_group_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", (col("id") < 0).cast("string"))
    assert (
        max_partition_fraction(
            ranking.running_totals(df, ["id"], {"rank": lit(1)}, by=["key"])
        )
        < 0.5
    )


def test_exact_medians_use_distributed_ranking_only_for_large_groups(
    spark, monkeypatch
):
    running_totals_spy = Mock(wraps=ranking.running_totals)
    monkeypatch.setattr(ranking, "running_totals", running_totals_spy)
    df = spark.range(25_000).selectExpr(
        "if(id < 5000, 0, id DIV 4) AS key", "id AS amount"
    )
    assert ranking.compute_exact_medians(df, ["key"], "amount").count() == 5_001
    assert collect_sorted_rows(
        running_totals_spy.call_args.args[0].groupBy("key").count()
    ) == [(0, 5_000)]


def test_supplier_savings_shuffles_once_after_medians(spark, small, plan_of):
    after_medians, window_node, _ = plan_of(
        analysis.cheapest_supplier_savings(spark, small)
    ).partition("+- Window")
    assert window_node and after_medians.count("+- Exchange") == 1


@pytest.mark.parametrize("scope", ["page", "document"])
def test_mining_distributes_large_document_across_partitions(spark, scope):
    content = "".join(
        f"===== Page {page_no} =====\nK Clavier 1 2,0 2,0 7 %\n"
        for page_no in range(40 * PAGES_PER_SECTION)
    )
    pages_df = split_pages(
        table(spark, "ocr_dumps", [{"source": "lot.txt", "content": content}])
    )
    assert (
        max_partition_fraction(invoice_mining.mine_supplier_invoices(pages_df, scope))
        < 0.3
    )


def test_pending_scans_are_fetched_in_batches_without_shuffling_content(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr("scanledger.sources.inputs.KEYS_PER_BROADCAST", 4)
    files_df = table(
        spark,
        "scan_files",
        [{"object_key": str(i), "content": b"x"} for i in range(40)],
    )
    files_df.repartition(6).write.parquet(str(tmp_path / "scan_files.parquet"))
    pending_df = workspace.stage(
        read_scan_listing(spark, str(tmp_path), sizes=False).filter(
            "object_key LIKE '1%'"
        )
    )
    batches = list(fetch_scans(spark, str(tmp_path), pending_df))
    assert len(batches) == 3 and not any(
        "+- Exchange" in plan_of(batch_df) for batch_df in batches
    )
    fetched_keys = sorted(
        key
        for batch_df in batches
        for key in collect_sorted_rows(batch_df, "object_key")
    )
    assert fetched_keys == collect_sorted_rows(pending_df, "object_key")


def test_page_deduplication_shuffles_only_candidate_duplicates(spark, small, plan_of):
    unique_plan, candidate_plan = plan_of(
        images.deduplicate_pages(read_table(spark, small, "page_images"))
    ).split("\n   +- ")[-2:]
    assert (
        re.search(r"LeftAnti.*\n.*:- FileScan .*pixels", unique_plan)
        and "LeftSemi" in candidate_plan
    )
    assert "Exchange" not in unique_plan.partition("LeftAnti")[0]


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    left_df, right_df = (
        spark.range(200).selectExpr("id DIV 1000 AS key", f"id AS {name}")
        for name in ("one", "other")
    )
    pairs_df = tiled_join(left_df, right_df, ["key"], rows_per_tile=20)
    assert (
        pairs_df.distinct().count() == pairs_df.count() == 40_000
        and max_partition_fraction(pairs_df) < 0.3
    )


def test_similarity_join_distributes_identical_baskets_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", 2)
    achat = table(
        spark,
        "achat",
        [{"num_facture": str(i), "ref": ref} for i in range(200) for ref in "abcde"],
    )
    facture = table(
        spark,
        "facture",
        [{"num_facture": str(i), "fournisseur": "A"} for i in range(200)],
    )
    assert (
        max_partition_fraction(similarity.find_similar_invoices(achat, facture)) < 0.3
    )


def test_extend_itemsets_distributes_large_basket_across_partitions(spark):
    basket_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS basket", "sequence(1, 300) AS tail"
    )
    assert (
        max_partition_fraction(
            product_sets.extend_itemsets(basket_df, "first", "second")
        )
        < 0.3
    )


def test_mining_uses_one_shuffle_one_window_and_no_python_udfs(spark, small, plan_of):
    plan = plan_of(
        invoice_mining.mine_supplier_invoices(read_pages(spark, small), recover=True)
    )
    assert (plan.count("+- Exchange"), plan.count("+- Window")) == (1, 1)
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "job", [dashboard.typed_purchases, quality.line_amount_audit, scans.recognize_pages]
)
def test_row_level_jobs_do_not_shuffle(spark, small, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, small))


def test_spend_rollup_prunes_columns_and_aggregates_before_join(spark, small, plan_of):
    plan = plan_of(analysis.spend_rollup(spark, small))
    assert "ReadSchema: struct<num_facture:string,montant:string>" in plan
    assert (
        plan.count("+- Exchange") == 3
        and "partial_sum" in plan.split("SortMergeJoin")[1]
    )


def test_key_prefix_filter_is_pushed_down(spark, small, plan_of):
    assert "StringStartsWith(object_key,cv/)" in plan_of(read_pdfs(spark, small, "cv/"))


@pytest.mark.parametrize(
    "job", [analysis.top_products_per_supplier, resumes.shortlist_candidates]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, small)))


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = workspace.shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in workspace.stage(spark.range(3)).inputFiles())
    assert folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)


def test_object_store_settings_omit_credentials_by_default():
    assert build_object_store_settings("http://store.example:9000") == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
