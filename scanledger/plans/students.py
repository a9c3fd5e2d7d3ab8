"""Jobs that clean and summarize the student CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from scanledger.operators import students
from scanledger.operators.cleaning import clean_table, preview
from scanledger.sources.csv_files import read_csv_inferred
from scanledger.sources.inputs import DataSource, read_table
from scanledger.sources.outputs import Destination, open_output
from scanledger.workspace import stage


def clean_students(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Overwrite ``students_clean`` with complete, deduplicated records, encoding skill levels as 1 to 3.

    Prints five rows and the schema as a sanity check on the load.
    """
    cleaned_df = students.clean_students(read_table(spark, data, "student_csv"))
    saved_df = open_output(spark, output).save_table("students_clean", cleaned_df)
    preview(saved_df).show()
    saved_df.printSchema()
    return saved_df.toDF(*map(str.lower, saved_df.columns))


def clean_inferred_csv(
    spark: SparkSession,
    data: str,
    output: Destination = None,
    level_columns: Sequence[str] = students.SKILL_FIELDS,
    table: str = "students_clean",
    sep: str = ",",
) -> DataFrame:
    """Infer the schema of ``data`` (a CSV file or folder of same-schema files), clean it and save it as one table."""
    cleaned_df = clean_table(read_csv_inferred(spark, data, sep), level_columns)
    return open_output(spark, output).save_table(table, cleaned_df)


def student_cleaning_report(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Count records by file and cleaning outcome, and write dropped records to ``students_dropped``."""
    outcomes_df = stage(
        students.classify_cleaning_outcomes(read_table(spark, data, "student_csv"))
    )
    open_output(spark, output).tables.replace(
        "students_dropped", outcomes_df.filter(col("outcome") != "kept")
    )
    return outcomes_df.groupBy("file_name", "outcome").agg(
        count("*").alias("record_count")
    )


def student_skill_levels(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize students' Python, SQL and Java skill levels and mean GPA by domain of interest."""
    return students.summarize_skill_levels(
        students.clean_students(read_table(spark, data, "student_csv"))
    )
