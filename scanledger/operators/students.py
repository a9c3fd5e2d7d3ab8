"""Clean and summarize student records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, min_by, struct, when

from scanledger.functions.expressions import any_of
from scanledger.functions.numbers import percentage, read_double, parse_integer
from scanledger.operators.cleaning import (
    clean_table,
    encode_levels,
    normalize_column_names,
    tidy_name,
)
from scanledger.operators.csv_lines import csv_records
from scanledger.operators.joins import skew_aware_join

# The fields of a student file, in order.
DETAIL_FIELDS = (
    "Student ID",
    "Full Name",
    "Age",
    "GPA",
    "Interested Domain",
    "Future Career",
)
SKILL_FIELDS = ("Python", "SQL", "Java")

DETAIL_COLUMNS = tuple(map(tidy_name, DETAIL_FIELDS))
LEVEL_COLUMNS = tuple(f"{skill}_Level" for skill in SKILL_FIELDS)
POSITION_COLUMNS = ("file_name", "line_no")


def parse_student_records(lines: DataFrame) -> DataFrame:
    """Parse records, normalizing column names and casting numeric fields. Each retains its position and raw line."""
    records = normalize_column_names(
        csv_records(lines, (*DETAIL_FIELDS, *SKILL_FIELDS), ",")
    )
    return records.withColumns(
        {
            "Student_ID": parse_integer(col("Student_ID"), "bigint"),
            "Age": parse_integer(col("Age")),
            "GPA": read_double(col("GPA")),
        }
    )


def clean_students(lines: DataFrame) -> DataFrame:
    """Return complete records, deduplicated across all files, with skill levels encoded."""
    return clean_table(
        parse_student_records(lines).select(*DETAIL_COLUMNS, *SKILL_FIELDS),
        SKILL_FIELDS,
    )


def classify_cleaning_outcomes(lines: DataFrame) -> DataFrame:
    """Label each record with its `clean_students` outcome: incomplete, unknown_level, repeated or kept."""
    records = _validate_records(lines)
    dedup_keys = [*DETAIL_COLUMNS, *LEVEL_COLUMNS]
    position = struct(*POSITION_COLUMNS)
    first_seen = (
        records.filter(col("fault").isNull())
        .groupBy(*dedup_keys)
        .agg(F.min(position).alias("earliest"))
    )
    outcome = coalesce(
        "fault", when(position == col("earliest"), "kept").otherwise("repeated")
    )
    return skew_aware_join(records, first_seen, dedup_keys, "left").select(
        *POSITION_COLUMNS, "line", outcome.alias("outcome")
    )


def get_first_clean_records(lines: DataFrame) -> DataFrame:
    """Return the first valid record for each student, by file name and line number."""
    record = struct(
        *(col(name).alias(name.lower()) for name in (*DETAIL_COLUMNS, *LEVEL_COLUMNS))
    )
    valid = _validate_records(lines).filter(col("fault").isNull())
    return (
        valid.groupBy("Student_ID")
        .agg(min_by(record, struct(*POSITION_COLUMNS)).alias("first"))
        .select("first.*")
    )


def summarize_skill_levels(students: DataFrame) -> DataFrame:
    """Compute student count, percentage of the domain and mean GPA per domain of interest, skill and level."""
    level_stats = (
        students.withColumnsRenamed(dict(zip(LEVEL_COLUMNS, SKILL_FIELDS)))
        .unpivot(["Interested_Domain", "GPA"], list(SKILL_FIELDS), "skill", "level")
        .groupBy(col("Interested_Domain").alias("interested_domain"), "skill", "level")
        .agg(count("*").alias("student_count"), avg("GPA").alias("mean_gpa"))
    )
    domain_total = F.sum("student_count").over(
        Window.partitionBy("interested_domain", "skill")
    )
    share = percentage(col("student_count"), domain_total)
    return level_stats.select(
        "interested_domain",
        "skill",
        "level",
        "student_count",
        share.alias("share_pct"),
        "mean_gpa",
    )


def _validate_records(lines: DataFrame) -> DataFrame:
    """Return encoded records with the rejection reason in ``fault``, which is null for valid records."""
    is_incomplete = any_of(
        col(name).isNull() for name in (*DETAIL_COLUMNS, *SKILL_FIELDS)
    )
    encoded = encode_levels(
        parse_student_records(lines).withColumn("incomplete", is_incomplete),
        SKILL_FIELDS,
    )
    has_unknown_level = any_of(col(name).isNull() for name in LEVEL_COLUMNS)
    return encoded.withColumn(
        "fault",
        when(col("incomplete"), "incomplete").when(has_unknown_level, "unknown_level"),
    )
