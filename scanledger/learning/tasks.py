"""Supervised classification tasks.

To score new rows with a saved model: ``DOCUMENT_TYPE.score(df, PipelineModel.load(path))``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scanledger.functions.aggregates import first_by, total
from scanledger.functions.numbers import vat_rate
from scanledger.learning.classifier import Classifier, logistic_regression, naive_bayes
from scanledger.learning.clues import (
    document_clues,
    line_clues,
    product_clues,
    student_clues,
)
from scanledger.operators.purchases import has_text

DOCUMENT_TYPE = Classifier(
    "doc_type", "predicted_type", document_clues, logistic_regression
)
LINE_TYPE = Classifier("line_type", "predicted_type", line_clues, naive_bayes)
VAT_RATE = Classifier(
    "usual_rate", "predicted_rate", product_clues, naive_bayes, label_type="int"
)
CAREER = Classifier(
    "future_career",
    "predicted_career",
    student_clues,
    logistic_regression,
    buckets=1 << 11,
)


def most_common_vat_rates(purchases_df: DataFrame) -> DataFrame:
    """Return each description's most frequent VAT rate (lowest on ties) and its count of lines with no rate."""
    rate, n_lines = col("rate"), col("count")
    counts_df = (
        purchases_df.filter(has_text("designation"))
        .groupBy("designation", vat_rate(col("tva")).alias("rate"))
        .count()
    )
    return counts_df.groupBy("designation").agg(
        first_by("rate", -n_lines, rate).alias("usual_rate"),
        total(when(rate.isNull(), n_lines)).alias("unrated_lines"),
    )
