"""Macroeconomic regime detection using k-means over the months of all panels.

Initialization is not random: it uses the lowest-cost quantile split along a single feature, which
Lloyd's algorithm can only improve on. Each iteration is one aggregation returning a row per cluster.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.numeric import ZERO_VARIANCE_TOLERANCE
from macroloom.functions.sql import comma_join, named_columns
from macroloom.models.experiments import Experiment, FitResult
from macroloom.schemas import MONTH_KEY
from macroloom.sources.scratch import checkpoint_df

CLUSTER_INPUTS = [
    "inflation_yoy",
    "spread_10y_3m",
    "real_fedfunds_rate",
    "industrial_production_yoy",
]

# Clip z-scores to this magnitude so that outliers such as hyperinflation don't get their own cluster.
Z_SCORE_LIMIT = 3

# Stop iterating once at most this fraction of rows would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 100

Centroids = Sequence[Sequence[float]]


def fit_regime_clusters(features_df: DataFrame, n_clusters: int = 4) -> FitResult:
    """Fit k-means and assign a zero-based ``cluster_id`` to each row with no missing inputs."""
    if n_clusters < 2:
        raise ValueError("clustering needs at least two clusters")
    complete_df = checkpoint_df(
        features_df.select(*MONTH_KEY, *CLUSTER_INPUTS).dropna()
    )
    stats = complete_df.selectExpr(
        "count(*) AS n_rows",
        "min(month_start) AS first_month",
        "max(month_start) AS last_month",
        f"{_feature_array_expr('avg({})')} AS means",
        f"{_feature_array_expr('stddev_pop({})')} AS deviations",
    ).first()

    model, metrics = {}, {"n_rows": stats.n_rows}
    assignments_df = complete_df.selectExpr(*MONTH_KEY, "0 AS cluster_id")
    if stats.n_rows:
        points_df = standardize_features(complete_df, stats.means, stats.deviations)
        centroids, metrics["squared_distance"] = _run_kmeans(points_df, n_clusters)
        model = {
            "means": stats.means,
            "deviations": stats.deviations,
            "centres": centroids,
        }
        assignments_df = points_df.selectExpr(
            *MONTH_KEY, f"{nearest(centroids)} AS cluster_id"
        )

    experiment = Experiment(
        name="regime_clusters",
        first_month=stats.first_month,
        last_month=stats.last_month,
        inputs=CLUSTER_INPUTS,
        preprocessing=f"standard scores of complete rows, limited to {Z_SCORE_LIMIT} either way",
        split="none",
        settings={"n_clusters": n_clusters, "settled_share": _CONVERGENCE_TOLERANCE},
        metrics=metrics,
        model=model,
    )
    return FitResult(assignments_df, experiment)


def standardize_features(
    features_df: DataFrame, means: Sequence[float], stddevs: Sequence[float]
) -> DataFrame:
    """Convert features to clipped z-scores using saved statistics. Constant features map to 0."""
    z_score_exprs = {}
    for name, mean, stddev in zip(CLUSTER_INPUTS, means, stddevs, strict=True):
        z_score_expr = (
            f"({name} - {mean}D) / {stddev}D"
            if stddev > ZERO_VARIANCE_TOLERANCE
            else "0D"
        )
        z_score_exprs[name] = (
            f"greatest(-{Z_SCORE_LIMIT}, least({Z_SCORE_LIMIT}, {z_score_expr}))"
        )
    return features_df.select(*MONTH_KEY, *named_columns(**z_score_exprs))


def nearest(centroids: Centroids) -> str:
    """Return a SQL expression for the index of a point's nearest centroid."""
    return f"{_nearest_centroid_expr(centroids)}.id"


def _feature_array_expr(template: str) -> str:
    return f"array({comma_join(template.format(name) for name in CLUSTER_INPUTS)})"


def _nearest_centroid_expr(centroids: Centroids) -> str:
    """Return a SQL struct expression with the nearest centroid's squared ``distance`` and ``id``."""
    candidates = []
    for index, centroid in enumerate(centroids):
        coordinates = zip(CLUSTER_INPUTS, centroid, strict=True)
        squared_diffs = (f"pow({name} - {value}D, 2)" for name, value in coordinates)
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {index} AS id)"
        )
    return f"least({comma_join(candidates)})" if len(candidates) > 1 else candidates[0]


def _cluster_summary_exprs() -> dict[str, str]:
    variance_expr = " + ".join(f"var_pop({name})" for name in CLUSTER_INPUTS)
    return {
        "n_rows": "count(*)",
        "centre": _feature_array_expr("avg({})"),
        "cost": f"count(*) * ({variance_expr})",
    }


def _init_centroids_by_quantile(points_df: DataFrame, n_clusters: int) -> Centroids:
    """Return the bucket means of the lowest-cost quantile split along a single feature."""
    quantiles = points_df.approxQuantile(
        CLUSTER_INPUTS, [i / n_clusters for i in range(1, n_clusters)], 0.001
    )
    bucket_exprs = comma_join(
        " + ".join(f"int({name} > {threshold}D)" for threshold in thresholds)
        for name, thresholds in zip(CLUSTER_INPUTS, quantiles, strict=True)
    )
    buckets = (
        points_df.selectExpr("*", f"posexplode(array({bucket_exprs})) AS (axis, share)")
        .groupBy("axis", "share")
        .agg(*named_columns(**_cluster_summary_exprs()))
        .collect()
    )
    best_axis = np.bincount(
        [b.axis for b in buckets], [b.cost for b in buckets]
    ).argmin()
    return [bucket.centre for bucket in sorted(buckets) if bucket.axis == best_axis]


def _run_kmeans(points_df: DataFrame, n_clusters: int) -> tuple[Centroids, float]:
    """Run Lloyd's algorithm and return the converged centroids and within-cluster sum of squares."""
    centroids = _init_centroids_by_quantile(points_df, n_clusters)
    previous_centroids = None
    previous_cost = 0.0
    for _ in range(_MAX_ITERATIONS):
        centroids = _add_farthest_centroids(points_df, centroids, n_clusters)
        n_moved_expr = (
            f"count_if(cluster_id != {nearest(previous_centroids)})"
            if previous_centroids
            else "count(*)"
        )
        clusters = sorted(
            points_df.selectExpr("*", f"{nearest(centroids)} AS cluster_id")
            .groupBy("cluster_id")
            .agg(*named_columns(**_cluster_summary_exprs(), n_moved=n_moved_expr))
            .collect()
        )
        if sum(c.n_moved for c in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            c.n_rows for c in clusters
        ):
            return previous_centroids, previous_cost
        # Centroids that produced an empty cluster must not be returned as the result.
        previous_centroids = centroids if len(clusters) == len(centroids) else None
        centroids = [c.centre for c in clusters]
        previous_cost = sum(c.cost for c in clusters)
    raise ArithmeticError(f"the clusters didn't settle in {_MAX_ITERATIONS} passes")


def _add_farthest_centroids(
    points_df: DataFrame, centroids: Centroids, n_clusters: int
) -> Centroids:
    """Add the farthest points as centroids, up to ``n_clusters`` or until no distinct point is left."""
    while len(centroids) < n_clusters:
        farthest_expr = f"max(struct({_nearest_centroid_expr(centroids)}.distance, {_feature_array_expr('{}')}))"
        squared_distance, point = points_df.selectExpr(farthest_expr).first()[0]
        if squared_distance <= ZERO_VARIANCE_TOLERANCE**2:
            break
        centroids = [*centroids, point]
    return centroids
