"""Shared training, scoring and evaluation for classifiers over hashed features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    get,
    lit,
    pmod,
    xxhash64,
)

from scanledger.workspace import checkpoint

_SPLIT_BUCKETS = 1000


def naive_bayes() -> Estimator:
    """Create a naive Bayes estimator. It trains in one pass and suffices when single features are decisive."""
    return NaiveBayes(smoothing=0.01, weightCol="weight")


def logistic_regression(penalty: float = 0.003, passes: int = 25) -> Estimator:
    """Create a logistic regression estimator. It needs several iterations but is robust to correlated features."""
    return LogisticRegression(
        family="multinomial",
        maxIter=passes,
        regParam=penalty,
        standardization=False,
        weightCol="weight",
    )


@dataclass(frozen=True)
class Classifier:
    """Predicts the ``label`` column from the ``clues`` features, writing the result to ``prediction``.

    Features are hashed into ``buckets`` dimensions, and only the ``max_labels`` most frequent labels are
    learned, so model size is independent of data size. Rows with rarer labels are excluded from training
    but are still scored.
    """

    label: str
    prediction: str
    clues: Callable[[], Column]
    estimator: Callable[[], Estimator]
    label_type: str = "string"
    buckets: int = 1 << 14
    max_labels: int = 200

    def fit(self, df: DataFrame, weight: str | None = None) -> PipelineModel | None:
        """Train on labelled rows, merging duplicates into weighted examples. Return None if no row is labelled."""
        label = col(self.label).cast("string")
        examples_df = checkpoint(
            df.filter(label.isNotNull())
            .groupBy(self._clues().alias("clues"), label.alias("name"))
            .agg(F.sum(weight or lit(1)).alias("weight"))
        )
        ranked_df = (
            examples_df.groupBy("name")
            .agg(F.sum("weight").alias("weight"))
            .orderBy(desc("weight"), "name")
        )
        labels = sorted(row.name for row in ranked_df.take(self.max_labels))
        if not labels:
            return None
        hasher = HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=self.buckets,
            binary=True,
        )
        indexed_df = examples_df.withColumn(
            "label", array_position(lit(labels), col("name")) - 1
        )
        model = self.estimator().fit(hasher.transform(indexed_df.filter("label >= 0")))
        return PipelineModel(
            [
                hasher,
                model,
                IndexToString(inputCol="prediction", outputCol="name", labels=labels),
            ]
        )

    def score(
        self,
        df: DataFrame,
        model: PipelineModel | None,
        probability_labels: Sequence[str] = (),
    ) -> DataFrame:
        """Add the prediction and its ``confidence`` (0 to 1). Both are null if ``model`` is None.

        Also add a ``chance_of_<label>`` probability for each of ``probability_labels``, null for unlearned labels.
        """
        if model is None:
            scored_df, labels, prediction, probabilities = (
                df,
                [],
                lit(None),
                lit(None).cast("array<double>"),
            )
        else:
            scored_df, labels = (
                model.transform(df.withColumn("clues", self._clues())),
                model.stages[-1].getLabels(),
            )
            prediction, probabilities = col("name"), vector_to_array(col("probability"))
        label_indices = {
            label: labels.index(label) if label in labels else -1
            for label in probability_labels
        }
        return scored_df.select(
            *df.columns,
            prediction.cast(self.label_type).alias(self.prediction),
            array_max(probabilities).alias("confidence"),
            *(
                get(probabilities, index).alias(f"chance_of_{label}")
                for label, index in label_indices.items()
            ),
        )

    def accuracy(
        self, df: DataFrame, model: PipelineModel | None, weight: str | None = None
    ) -> dict:
        """Return the number of labelled rows and the model's accuracy on them."""
        row_weight = col(weight) if weight else lit(1)
        is_correct = (col(self.prediction) == col(self.label)).cast("int")
        scored_df = self.score(df.filter(col(self.label).isNotNull()), model)
        n_rows, n_correct = scored_df.agg(
            F.sum(row_weight), F.sum(row_weight * is_correct)
        ).first()
        return {
            "rows": n_rows or 0,
            "accuracy": None if n_correct is None else n_correct / n_rows,
        }

    def _clues(self) -> Column:
        return coalesce(self.clues(), array())


def add_holdout_flag(
    df: DataFrame, key: str, label: str, fraction: float = 0.2
) -> DataFrame:
    """Add a ``held_out`` flag, true for about ``fraction`` of the labelled rows regardless of partitioning.

    Keys are hashed into buckets, and the number of holdout buckets is chosen to best match the fraction.
    """
    bucket = pmod(xxhash64(key), lit(_SPLIT_BUCKETS))
    is_labelled = col(label).isNotNull()
    bucket_counts = dict(df.filter(is_labelled).groupBy(bucket).count().collect())
    cum_counts = list(
        accumulate((bucket_counts.get(i, 0) for i in range(_SPLIT_BUCKETS)), initial=0)
    )
    n_holdout_buckets = min(
        range(len(cum_counts)),
        key=lambda n: abs(cum_counts[n] - fraction * cum_counts[-1]),
    )
    return df.withColumn("held_out", is_labelled & (bucket < n_holdout_buckets))
