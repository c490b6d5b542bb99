"""Cluster map cells by speed distribution into traffic types, such as free-flow or stop-and-go."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.analytics.reports import with_map_cell, filter_plausible_speed
from buslane.functions.geo import CELL_COLUMNS
from buslane.runtime import create_local_df

NUM_CLUSTERS = 4
MIN_CELL_REPORTS = 20

SPEED_BANDS = {
    "stopped_share": "kph = 0",
    "slow_share": "kph BETWEEN 1 AND 15",
    "medium_share": "kph BETWEEN 16 AND 30",
    "fast_share": "kph > 30",
}

_CENTROIDS_SCHEMA = "cluster_no int, " + ", ".join(
    f"{band} double" for band in SPEED_BANDS
)


def compute_speed_distributions(reports: DataFrame) -> DataFrame:
    """Return the share of reports in each speed band for map cells with enough reports."""
    shares = [
        F.expr(f"avg(int({condition})) AS {band}")
        for band, condition in SPEED_BANDS.items()
    ]
    cells = with_map_cell(filter_plausible_speed(reports)).groupBy(*CELL_COLUMNS)
    return cells.agg(F.count("*").alias("reports"), *shares).where(
        f"reports >= {MIN_CELL_REPORTS}"
    )


def fit(distributions: DataFrame, path: str) -> None:
    """Fit k-means and save the centroids, numbered from slowest to fastest."""
    centroids = []
    if not distributions.isEmpty():
        features = distributions.select(
            array_to_vector(F.array(*SPEED_BANDS)).alias("features")
        )
        model = KMeans(k=NUM_CLUSTERS, maxIter=100, tol=1e-3, seed=1).fit(features)
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=_mean_band
        )
    centroid_rows = [
        (cluster_no, *centroid) for cluster_no, centroid in enumerate(centroids)
    ]
    create_local_df(
        distributions.sparkSession, centroid_rows, _CENTROIDS_SCHEMA
    ).write.parquet(path)


def assign_clusters(distributions: DataFrame, path: str) -> DataFrame:
    """Add ``cluster_no``, the number of the nearest saved centroid."""
    candidates = ["named_struct('distance', double('infinity'), 'number', int(NULL))"]
    for centroid in (
        distributions.sparkSession.read.schema(_CENTROIDS_SCHEMA)
        .parquet(path)
        .collect()
    ):
        distance = " + ".join(
            f"pow({band} - {centroid[band]!r}D, 2)" for band in SPEED_BANDS
        )
        candidates.append(
            f"named_struct('distance', {distance}, 'number', {centroid.cluster_no})"
        )
    return distributions.withColumn(
        "cluster_no", F.expr(f"array_min(array({', '.join(candidates)})).number")
    )


def _mean_band(shares: list[float]) -> float:
    return sum(band * share for band, share in enumerate(shares))
