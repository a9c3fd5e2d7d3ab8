"""Tests for table stores. JDBC tests use Derby embedded in the test JVM, so no server is needed."""

import uuid

import pytest
from pyspark.sql.functions import col, floor, nullifzero, spark_partition_id

from scanledger.plans import students, tables
from scanledger.sources.csv_files import read_csv
from scanledger.sources.jdbc import JdbcStore, read_jdbc, write_jdbc
from scanledger.sources.outputs import Output
from scanledger.sources.stores import ParquetStore
from scanledger.sources.transfers import export_tables
from tests.support import (
    assert_matches_reference_sql,
    make_failing_df,
    collect_sorted_rows,
)


@pytest.fixture
def database(spark, tmp_path) -> JdbcStore:
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["parquet", "database"])
def store(request, spark, tmp_path):
    return (
        ParquetStore(spark, str(tmp_path / "tables"))
        if request.param == "parquet"
        else request.getfixturevalue("database")
    )


def test_replace_and_append(spark, store):
    assert not store.exists("my_items")
    store.append("my_items", spark.range(1))
    store.append("my_items", spark.range(2))
    assert collect_sorted_rows(store.read("my_items")) == [(0,), (0,), (1,)]
    store.replace(
        "my_items",
        store.read("my_items").select((col("id") + 5).alias("later")).distinct(),
    )
    assert collect_sorted_rows(store.read("my_items"), "later") == [(5,), (6,)]
    assert store.exists("my_items") and not store.exists("my_item_")


@pytest.mark.parametrize("action", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, store, action):
    store.replace("items", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        getattr(store, action)("items", make_failing_df(spark.range(100)))
    assert collect_sorted_rows(store.read("items")) == [(0,), (1,)]


def test_append_skips_duplicate_and_stale_versions(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    for version in (1, 1, 3, 2):
        store.append("items", spark.range(version, version + 1), version)
    assert (store.version("items"), collect_sorted_rows(store.read("items"))) == (
        3,
        [(1,), (3,)],
    )


def test_csv_round_trips_through_store(spark, store, tmp_path):
    (tmp_path / "in.csv").write_text('code;adresse_F\n007;"é; B"\n;\n', "utf-8")
    for write in (store.replace, store.replace, store.append):
        write("staged", read_csv(spark, str(tmp_path / "in.csv"), ";"))
    export_tables(spark, {"staged": store.read("staged")}, str(tmp_path))
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path / "staged_export")))
        == [(None, None)] * 2 + [("007", "é; B")] * 2
    )


def test_jdbc_read_partitions_on_numeric_column(spark, database):
    write_jdbc(
        spark.range(100).select(nullifzero("id").alias("id")), database.url, "items"
    )
    items_df = read_jdbc(spark, database.url, "items", split_on="id", splits=4)
    assert items_df.select(spark_partition_id()).distinct().count() == 4
    assert items_df.count() == 100


def test_duplicate_rows_from_task_retry_are_not_published(spark, database, monkeypatch):
    def write_with_duplicate(df, url, table, **options):
        monkeypatch.undo()
        write_jdbc(df.union(df.limit(1)), url, table, **options)

    monkeypatch.setattr("scanledger.sources.jdbc.write_jdbc", write_with_duplicate)
    database.replace("items", spark.range(2))
    assert collect_sorted_rows(database.read("items")) == [(0,), (1,)]


def test_jdbc_writes_clean_up_staging_tables(spark, database):
    database.replace("items", spark.range(1))
    database.append("items", spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        database.replace("items", make_failing_df(spark.range(100)))
    assert collect_sorted_rows(
        database.read("SYS.SYSTABLES").filter("TABLETYPE = 'T'"), "TABLENAME"
    ) == [("ITEMS",)]


@pytest.mark.parametrize(
    "job", [students.clean_students, tables.import_staging_csv, tables.merge_invoices]
)
def test_jobs_write_tables_to_database(spark, odd, database, tmp_path, job):
    assert_matches_reference_sql(
        job.__name__, job(spark, odd, Output(spark, str(tmp_path), database)), odd
    )


def test_purchase_tables_are_exported_from_database(spark, odd, database, tmp_path):
    for name in tables.PURCHASE_TABLES:
        database.replace(name, spark.read.parquet(f"{odd}/{name}.parquet"))
    assert_matches_reference_sql(
        "export_purchase_tables",
        tables.export_purchase_tables(spark, database, str(tmp_path)),
        odd,
    )


def test_jdbc_read_partitions_on_string_column(spark, database):
    source_df = spark.range(100).selectExpr(
        "if(id < 30, \"l'an\", concat('F', id)) AS num_facture"
    )
    write_jdbc(
        source_df,
        database.url,
        "facture",
        createTableColumnTypes="num_facture VARCHAR(20)",
    )
    invoices_df = read_jdbc(
        spark, database.url, "facture", split_on="num_facture", splits=8
    )
    assert collect_sorted_rows(invoices_df) == collect_sorted_rows(source_df)
    assert invoices_df.select(spark_partition_id()).distinct().count() >= 6


def test_appended_folders_are_compacted_periodically(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path), merge_every=3)
    folder_counts = []
    for i in range(10):
        store.append("items", spark.range(i, i + 1, numPartitions=1))
        folder_counts.append(
            len({path.rpartition("/")[0] for path in store.read("items").inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert (store.version("items"), collect_sorted_rows(store.read("items"))) == (
        10,
        list(zip(range(10))),
    )


def test_partitions_are_read_and_replaced_independently(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    partition_expr = floor(col("id") / 10)
    store.append("items", spark.range(9, 21), part_of=partition_expr)
    store.replace("items", spark.range(15, 16), part_of=partition_expr, parts={1, 2})
    assert collect_sorted_rows(store.read("items")) == [(9,), (15,)]
    assert (
        collect_sorted_rows(store.read("items", {0, 7})),
        collect_sorted_rows(store.read("items", {2}), "id"),
    ) == ([(9,)], [])
