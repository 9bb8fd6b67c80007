"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import create_literal_df
from starloom.operators.staging import stage
from starloom.reports.customers import customer_activity
from starloom.sources.warehouse import Warehouse
from starloom.star import StarSchema

SEGMENT_MODEL = "customer_segment_model"
NUM_SEGMENTS = 5

_FEATURES = {
    "recency": "CAST(recency_days AS DOUBLE)",
    "purchases": "ln(total_purchases)",
    "spending": "log1p(greatest(total_spent, 0))",
}


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and centroids in scaled space, largest segment first."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...]

    def point(self) -> list[Column]:
        """Return the standardised feature columns, using 0 for constant features."""
        return [
            (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                _FEATURES.values(), self.means, self.deviations
            )
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` (1-based) and the squared ``distance`` to its centroid."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow({name} - ({coordinate!r}D), 2)"
                for name, coordinate in zip(_FEATURES, centroid)
            )
            for centroid in self.centres
        )
        return profiles.withColumns(dict(zip(_FEATURES, self.point()))).selectExpr(
            *profiles.columns,
            f"array_min(array({distances_sql})) AS distance",
            f"CAST(array_position(array({distances_sql}), distance) AS INT) AS segment",
        )

    def save(self, warehouse: Warehouse) -> None:
        """Publish the model as a table with one row per feature."""
        columns = {
            "feature": list(_FEATURES),
            "mean": self.means,
            "deviation": self.deviations,
            "centres": list(zip(*self.centres)),
        }
        warehouse.publish_table(
            SEGMENT_MODEL, create_literal_df(warehouse.spark, columns)
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> SegmentModel:
        """Load the most recently saved model."""
        params_by_feature = {
            row.feature: row[1:] for row in warehouse.read(SEGMENT_MODEL).collect()
        }
        means, stddevs, coordinates = zip(
            *(params_by_feature[name] for name in _FEATURES)
        )
        return cls(means, stddevs, tuple(zip(*coordinates)))


def build_customer_profiles(star: StarSchema) -> DataFrame:
    """Return recency_days, total_purchases and total_spent for each customer with a dated sale."""
    metric_columns = ("total_purchases", "total_spent")
    activity = stage(
        customer_activity(star).select("customer_id", "last_date", *metric_columns)
    )
    latest_date = F.lit(activity.agg(F.max("last_date")).first()[0])
    recency = F.datediff(latest_date, "last_date").alias("recency_days")
    return activity.select("customer_id", recency, *metric_columns)


def fit_segments(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> SegmentModel:
    """Fit ``num_segments`` non-empty clusters, or fewer if there are too few distinct points."""
    stddev_exprs = (
        f"IF(min({x}) < max({x}), stddev_pop({x}), 0D)" for x in _FEATURES.values()
    )
    means, stddevs = profiles.selectExpr(
        f"array({', '.join(f'coalesce(avg({x}), 0D)' for x in _FEATURES.values())})",
        f"array({', '.join(stddev_exprs)})",
    ).first()
    model = SegmentModel(
        tuple(means), tuple(stddevs), centres=((0.0,) * len(_FEATURES),)
    )
    if not any(stddevs):
        return model
    features_df = profiles.select(
        array_to_vector(F.array(*model.point())).alias("features")
    )
    kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(
        features_df
    )
    centroids = tuple(
        tuple(centroid.tolist()) for centroid in kmeans_model.clusterCenters()
    )
    return _reseed_and_sort_centroids(
        replace(model, centres=centroids), profiles, num_segments
    )


def _reseed_and_sort_centroids(
    model: SegmentModel, profiles: DataFrame, num_segments: int
) -> SegmentModel:
    """Reseed empty clusters with the farthest point and sort centroids by descending cluster size."""
    while True:
        assignments = model.assign(profiles)
        cluster_stats = assignments.groupBy("segment").agg(
            F.count("*").alias("size"),
            F.max("distance").alias("radius"),
            F.max_by(F.array(*model.point()), "distance").alias("outlier"),
        )
        nonempty_clusters = sorted(
            cluster_stats.collect(), key=lambda row: (-row.size, row.segment)
        )
        centroids = tuple(model.centres[row.segment - 1] for row in nonempty_clusters)
        widest_cluster = max(nonempty_clusters, key=lambda row: row.radius)
        if len(centroids) == num_segments or widest_cluster.radius == 0:
            return replace(model, centres=centroids)
        model = replace(model, centres=(*centroids, tuple(widest_cluster.outlier)))
