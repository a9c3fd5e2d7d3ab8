"""Read and write database tables over JDBC. The caller supplies the URL, credentials and driver JAR."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession

from scanledger.workspace import stage

# Default number of concurrent database connections (one per task).
DEFAULT_CONNECTIONS = 16

_MAX_LOAD_ATTEMPTS = 3


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_on: str | None = None,
    splits: int = DEFAULT_CONNECTIONS,
    **options: str,
) -> DataFrame:
    """Read a table or view, in ``splits`` partitions if ``split_on`` names a numeric, date or string column."""
    options = {"fetchsize": "10000", **options}
    unpartitioned_df = spark.read.jdbc(url, table, properties=options)
    if not split_on:
        return unpartitioned_df
    dialect = _get_dialect(spark, url)
    column = dialect.quoteIdentifier(split_on)
    bounds_query = f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS n FROM {table}"
    lower, upper, non_null_count = _fetch_first_row(spark, url, bounds_query, options)
    if not non_null_count or splits < 2:
        return unpartitioned_df
    if not isinstance(lower, str):
        partition_options = {
            "partitionColumn": split_on,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": splits,
        }
        return spark.read.load(
            format="jdbc", url=url, dbtable=table, **{**options, **partition_options}
        )

    # Strings have no numeric stride, so query evenly spaced partition boundaries in the database's collation order.
    sorted_query = (
        f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
    )
    boundary_queries = (
        f"{sorted_query} OFFSET {non_null_count * i // splits} ROWS FETCH FIRST 1 ROWS ONLY"
        for i in range(1, splits)
    )
    boundaries = [
        dialect.compileValue(_fetch_first_row(spark, url, query, options)[0])
        for query in boundary_queries
    ]
    range_predicates = (
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    )
    predicates = [
        f"{column} IS NULL OR {column} < {boundaries[0]}",
        *range_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
    return spark.read.jdbc(url, table, predicates=predicates, properties=options)


def write_jdbc(
    rows: DataFrame, url: str, table: str, mode: str = "overwrite", **options: str
) -> None:
    """Overwrite or append to a table, with each task inserting its partition in batches."""
    rows.write.format("jdbc").options(
        url=url, dbtable=table, **{"batchsize": 10_000, **options}
    ).save(mode=mode)


class JdbcStore:
    """A `scanledger.sources.stores.TableStore` backed by a JDBC database.

    Tasks load a staging table, which is then published in a single transaction. Replacement is atomic
    on databases with transactional DDL, such as PostgreSQL. ``split_on`` maps each table to the
    partition column used by `read_jdbc`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        split_on: Mapping[str, str] | None = None,
        **options: str,
    ):
        self.spark = spark
        self.url = url
        self.split_on = dict(split_on or {})
        self.options = options

    def exists(self, name: str) -> bool:
        *schema, table = name.split(".")
        with self._connection() as connection:
            metadata = connection.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            matches = metadata.getTables(
                None,
                fold_case(schema[-1]) if schema else connection.getSchema(),
                fold_case(table),
                None,
            )
            while matches.next():
                if matches.getString("TABLE_NAME") == fold_case(table):
                    return True
        return False

    def read(self, name: str) -> DataFrame:
        return read_jdbc(
            self.spark, self.url, name, self.split_on.get(name), **self.options
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        staging_table = _make_staging_table_name(name)
        drop_statements = [f"DROP TABLE {name}"] if self.exists(name) else []
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby")
            else "ALTER TABLE {} RENAME TO {}"
        )
        self._load(
            rows,
            staging_table,
            [*drop_statements, rename_sql.format(staging_table, name.split(".")[-1])],
        )

    def append(self, name: str, rows: DataFrame) -> None:
        if not self.exists(name):
            return self.replace(name, rows)
        staging_table = _make_staging_table_name(name)
        columns = ", ".join(
            map(_get_dialect(self.spark, self.url).quoteIdentifier, rows.columns)
        )
        self._load(
            rows,
            staging_table,
            [
                f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}",
                f"DROP TABLE {staging_table}",
            ],
        )

    def _load(
        self, rows: DataFrame, staging_table: str, post_load_statements: Sequence[str]
    ) -> None:
        """Load the staging table, then run ``post_load_statements`` in one transaction.

        If an executor is lost just after committing, the task retry inserts duplicate rows,
        so a load is accepted only if the staging table's row count matches the source.
        """
        rows = stage(rows)
        expected_count = rows.count()
        try:
            for _ in range(_MAX_LOAD_ATTEMPTS):
                write_jdbc(
                    rows,
                    self.url,
                    staging_table,
                    **{"numPartitions": DEFAULT_CONNECTIONS, **self.options},
                )
                if (
                    _fetch_first_row(
                        self.spark,
                        self.url,
                        f"SELECT COUNT(*) AS n FROM {staging_table}",
                        self.options,
                    )[0]
                    == expected_count
                ):
                    return self._transaction(post_load_statements)
            raise RuntimeError(
                f"Tasks kept repeating their inserts into {staging_table}"
            )
        finally:
            if self.exists(staging_table):
                self._transaction([f"DROP TABLE {staging_table}"])

    def _transaction(self, statements: Sequence[str]) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark.sparkContext._gateway.jvm
        settings = jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": "unused", **self.options}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        connection = (
            _get_dialect(self.spark, self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _fetch_first_row(
    spark: SparkSession, url: str, query: str, options: Mapping[str, str]
) -> Row:
    return spark.read.load(format="jdbc", url=url, query=query, **options).first()


def _make_staging_table_name(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"


def _get_dialect(spark: SparkSession, url: str):
    return spark.sparkContext._gateway.jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        url
    )
