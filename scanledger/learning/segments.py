"""K-means segmentation on log-transformed size measures."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

_POINTS_PER_TASK = 200_000


@dataclass(frozen=True)
class SegmentationModel:
    """Scaling parameters and centroids for assigning new rows to segments. Segment 1 has the smallest values."""

    measures: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def point(self) -> list[Column]:
        """Return the standardized ln(1 + x) of each measure, or 0 for measures with zero variance."""
        return [
            (_log_scale(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(self.measures, self.means, self.deviations)
        ]

    def segment(self) -> Column:
        """Return the 1-based index of the nearest centroid."""
        point = self.point()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centroid))
                for centroid in self.centres
            )
        )
        return array_position(distances, array_min(distances)).cast("int")


def fit_segments(
    df: DataFrame, measures: Sequence[str], n_segments: int = 4, seed: int = 1
) -> SegmentationModel:
    """Fit k-means with ``n_segments`` clusters, or fewer if there are not enough distinct points."""
    log_cols = [_log_scale(name) for name in measures]
    stddevs = [
        when(F.min(col) < F.max(col), stddev_pop(col)).otherwise(0.0)
        for col in log_cols
    ]
    n_rows, means, stddevs = df.agg(
        count("*"), array(*map(avg, log_cols)), array(*stddevs)
    ).first()
    scaler = SegmentationModel(measures, means, stddevs)
    if not any(stddevs):
        return replace(scaler, centres=[[0.0] * len(measures)])

    # Initial centroids are sampled per partition, so partition and sort deterministically for reproducibility.
    partitioned_df = df.repartition(
        ceil(n_rows / _POINTS_PER_TASK) + 1, *df.columns
    ).sortWithinPartitions(*measures)
    features_df = partitioned_df.select(
        array_to_vector(array(*scaler.point())).alias("features")
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=1e-3).fit(features_df)
    return replace(
        scaler,
        centres=sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        ),
    )


def _log_scale(measure: str) -> Column:
    return log1p(greatest(F.col(measure).cast("double"), lit(0.0)))
