"""Cluster quality of any assignment: size, centroid, RMS radius and diameter, densities.

The radius is the root-mean-square distance to the centroid, r^2 = sum over
dimensions of the population variance. The diameter is the root-mean-square
distance over distinct member pairs, which equals 2n/(n-1) * r^2 squared, so no
pairs are formed. Densities are n / r^2 and n / d^2, 0 when the divisor is 0.
One aggregation with numerically stable per-dimension variances gives all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import dim_aggs, tree_sum


def cluster_moments(assigned: DataFrame, dim: int, group_cols: list[str] | None = None) -> DataFrame:
    """``n_points``, ``centroid`` and ``r2`` per cluster (and any extra grouping columns)."""
    keys = group_cols or ["cluster_id"]
    v = F.col("features")
    return assigned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        dim_aggs("features", dim, F.avg).alias("centroid"),
        tree_sum([F.var_pop(v[i]) for i in range(dim)]).alias("r2"),
    )


def cluster_metrics(assigned: DataFrame, dim: int, group_cols: list[str] | None = None) -> DataFrame:
    """``n_points, radius, diameter, density_r, density_d`` per cluster."""
    keys = group_cols or ["cluster_id"]
    m = cluster_moments(assigned, dim, keys)
    n = F.col("n_points").cast("double")
    d2 = F.when(F.col("n_points") > 1, F.lit(2.0) * n / (n - F.lit(1.0)) * F.col("r2")).otherwise(F.lit(0.0))
    return m.select(
        *keys,
        "n_points",
        F.sqrt("r2").alias("radius"),
        F.sqrt(d2).alias("diameter"),
        F.when(F.col("r2") > 0, n / F.col("r2")).otherwise(F.lit(0.0)).alias("density_r"),
        F.when(d2 > 0, n / d2).otherwise(F.lit(0.0)).alias("density_d"),
    )


def quality_summary(metrics: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Unweighted means of the cluster metrics: every cluster weighs the same."""
    aggs = [
        F.avg("radius").alias("avg_radius"),
        F.avg("diameter").alias("avg_diameter"),
        F.avg("density_r").alias("avg_density_r"),
        F.avg("density_d").alias("avg_density_d"),
    ]
    if group_cols:
        return metrics.groupBy(*group_cols).agg(*aggs)
    return metrics.agg(F.count(F.lit(1)).alias("n_clusters"), *aggs)
