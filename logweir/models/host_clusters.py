"""Grouping hosts by behaviour, so that failing, slow or over-verbose machines stand apart."""

from __future__ import annotations

import math
import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from logweir.functions.events import ERROR_COUNT, IS_TIMED
from logweir.operators.frames import cached, derive, materialize, summarize

FEATURE_COLUMNS = ("error_share", "debug_share", "mean_log_ms")

_POINTS_PER_TASK = 100_000


class ClusterConvergenceWarning(UserWarning):
    """No start of k-means gave clusters as tight as asked for. The best of them is returned."""


def compute_host_features(logs: DataFrame) -> DataFrame:
    """The `TRAITS` of each host that has a timed log."""
    # Summed as whole numbers, so that the order of the rows cannot change the result.
    log_ms = f"if({IS_TIMED}, cast(bigint(log1p(response_duration_ms) * 1e14) AS decimal(18,0)), 0)"
    hosts = summarize(
        logs.where("host <> ''"),
        ["host"],
        error_share=f"{ERROR_COUNT} / count(*)",
        debug_share="count_if(log_level = 'DEBUG') / count(*)",
        mean_log_ms=f"try_divide(double(sum({log_ms})), count_if({IS_TIMED})) / 1e14",
    )
    return hosts.where("mean_log_ms IS NOT NULL")


def cluster_hosts(
    logs: DataFrame, clusters: int = 4, max_spread: float = 0.55, max_starts: int = 20
) -> DataFrame:
    """Each host's traits and its `cluster_no`, by k-means over the standardised traits.

    It starts again from other centres until no cluster is empty and at most `max_spread` of the
    variance is left within them, and warns of `LooseClusters` if `max_starts` are not enough.
    Clusters are numbered by rising error share.
    """
    hosts = materialize(compute_host_features(logs))
    scales = hosts.selectExpr(
        *(f"struct(avg({t}), stddev_pop({t}))" for t in FEATURE_COLUMNS)
    ).first()
    coordinates = [
        (
            f"round(({trait} - {mean!r}D) / {deviation!r}D, 9)"
            if (deviation or 0) > 1e-12
            else "0D"
        )
        for trait, (mean, deviation) in zip(FEATURE_COLUMNS, scales)
    ]
    placed = derive(hosts, point=f"array({', '.join(coordinates)})")
    distances = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - {float(at)!r}D, 2)" for axis, at in enumerate(centre)
        )
        for centre in sorted(_fit_centroids(placed, clusters, max_spread, max_starts))
    )
    return derive(
        placed, distances=f"cast(array({distances}) AS array<double>)"
    ).selectExpr(
        "host",
        *FEATURE_COLUMNS,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
    )


def _fit_centroids(
    placed: DataFrame, clusters: int, max_spread: float, max_starts: int
) -> list[list[float]]:
    distinct = summarize(placed, ["point"], weight="count(*)")
    count, variance = distinct.selectExpr(
        "count(*)", "sum(weight * aggregate(point, 0D, (total, x) -> total + x * x))"
    ).first()
    if count <= clusters:
        return [row.point for row in distinct.take(clusters)]
    # A layout that follows from the points alone makes the seeded starts the same on any cluster.
    laid_out = distinct.repartition(math.ceil(count / _POINTS_PER_TASK), "point")
    with cached(laid_out.sortWithinPartitions("point")) as points:
        examples = points.select(array_to_vector("point").alias("features"), "weight")
        fits = []
        for seed in range(max_starts):
            model = KMeans(k=clusters, weightCol="weight", maxIter=100, seed=seed).fit(
                examples
            )
            unused = clusters - sum(size > 0 for size in model.summary.clusterSizes)
            spread = model.summary.trainingCost / variance
            centres = [list(centre) for centre in model.clusterCenters()]
            if not unused and spread <= max_spread:
                return centres
            fits.append((unused, spread, centres))
    unused, spread, centres = min(fits)
    message = f"{spread:.0%} of the variance is left within the clusters, and {unused} are empty"
    warnings.warn(message, ClusterConvergenceWarning, stacklevel=3)
    return centres
