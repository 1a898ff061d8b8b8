"""K-means clustering of departments by their distribution of hires across jobs.

Profiles and centroids are sparse tables of (department or cluster, job, share), so neither has to
fit on one machine. MLlib's k-means is not used because its seeds depend on partitioning and it may
leave a cluster empty, whereas the result here must be deterministic with no empty clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    equal_null,
    expr,
    get,
    lit,
    sqrt,
    when,
)

from rosterlake.functions.columns import sum_where
from rosterlake.model import DEPARTMENTS, JOBS
from rosterlake.operators.reports import alias_id_as_foreign_key
from rosterlake.runtime import materialize, materialize_with_metrics

# Round squared distances so that floating-point summation order does not affect the result.
_DECIMALS = 13


def build_job_profiles(
    employees: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Compute each known job's `share` of a known department's `hires`; `norm` is sum(share^2)."""
    counts = (
        employees.groupBy("department_id", "job_id")
        .count()
        .join(
            alias_id_as_foreign_key(departments, DEPARTMENTS)
            .select("department_id")
            .distinct(),
            "department_id",
        )
        .join(alias_id_as_foreign_key(jobs, JOBS).select("job_id").distinct(), "job_id")
    )
    totals = counts.groupBy("department_id").agg(
        F.sum("count").alias("hires"), F.sum(F.pow("count", 2)).alias("squares")
    )
    return counts.join(totals, "department_id").selectExpr(
        "department_id",
        "hires",
        "squares / hires / hires AS norm",
        "job_id",
        "count / hires AS share",
    )


def cluster_profiles(profiles: DataFrame, max_clusters: int) -> DataFrame:
    """Return each department's cluster, identified by its lowest member id, and centroid distance.

    Iterates until no assignment changes. Returns fewer than `max_clusters` clusters only if there
    are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    seeds = _choose_seeds(profiles, max_clusters)
    if not seeds:
        return profiles.selectExpr(
            "department_id", "hires", "0L AS cluster_id", "0D AS distance"
        )
    num_clusters = len(seeds)
    members = _distances_to_seeds(profiles, seeds)
    members = members.withColumn("cluster", lit(None).cast("int"))
    while True:
        members, metrics = materialize_with_metrics(
            members.withColumn("nearest", _nearest_cluster()),
            moved=count_if(~equal_null("cluster", "nearest")),
            **{f"size_{n}": count_if(col("nearest") == n) for n in range(num_clusters)},
        )
        if not metrics["moved"]:
            break
        assignments, sizes = _fill_empty_clusters(
            members, [metrics[f"size_{n}"] for n in range(num_clusters)]
        )
        members = _distances_to_means(profiles, assignments, sizes).join(
            assignments, "department_id"
        )

    cluster_ids = members.groupBy("cluster").agg(
        F.min("department_id").alias("cluster_id")
    )
    return members.join(cluster_ids, "cluster").selectExpr(
        "department_id", "hires", "cluster_id", "sqrt(squared[cluster]) AS distance"
    )


def _choose_seeds(profiles: DataFrame, max_clusters: int) -> list[Row]:
    """Choose initial centroids by farthest-first traversal, starting from the largest department.

    Distance is weighted by size because very small departments have outlying profiles.
    """
    seeds: list[Row] = []
    candidates = profiles.withColumn("merit", col("hires"))
    while len(seeds) < max_clusters:
        if seeds:
            weighted_distance = array_min("squared") * sqrt("hires")
            candidates = _distances_to_seeds(profiles, seeds).withColumn(
                "merit", weighted_distance
            )
        best = candidates.orderBy(desc("merit"), "department_id").first()
        if best is None or best.merit == 0:
            break
        seeds.append(best)
    return seeds


def _distances_to_seeds(profiles: DataFrame, seeds: list[Row]) -> DataFrame:
    seed_ids = [seed.department_id for seed in seeds]
    centroids = profiles.filter(col("department_id").isin(seed_ids)).select(
        (array_position(lit(seed_ids), col("department_id")) - 1).alias("cluster"),
        "job_id",
        col("share").alias("weight"),
    )
    return _distances(profiles, centroids, [seed.norm for seed in seeds])


def _distances_to_means(
    profiles: DataFrame, assignments: DataFrame, sizes: list[int]
) -> DataFrame:
    cluster = col("cluster")
    weight = col("weight")
    centroids, norms = materialize_with_metrics(
        profiles.join(assignments, "department_id")
        .groupBy("cluster", "job_id")
        .agg((F.sum("share") / lit(sizes)[cluster]).alias("weight")),
        **{
            f"norm_{n}": sum_where(cluster == n, weight * weight)
            for n in range(len(sizes))
        },
    )
    return _distances(
        profiles, centroids, [norms[f"norm_{n}"] for n in range(len(sizes))]
    )


def _distances(
    profiles: DataFrame, centroids: DataFrame, norms: list[float]
) -> DataFrame:
    """Compute each department's `squared` centroid distances as |p|^2 - 2 dot(p, c) + |c|^2."""
    squared_distances = []
    for cluster, norm in enumerate(norms):
        dot_product = f"sum(if(cluster = {cluster}, share * weight, 0))"
        squared_distances.append(
            expr(f"abs(round(norm - 2 * {dot_product} + {norm!r}D, {_DECIMALS}))")
        )
    return (
        profiles.join(centroids, "job_id", "left")
        .groupBy("department_id", "hires", "norm")
        .agg(array(*squared_distances).alias("squared"))
    )


def _nearest_cluster() -> Column:
    """Return the nearest cluster, keeping the current one on ties to guarantee convergence."""
    min_distance = array_min("squared")
    current_is_nearest = get("squared", col("cluster")) == min_distance
    first_nearest = (array_position("squared", min_distance) - 1).cast("int")
    return when(current_is_nearest, col("cluster")).otherwise(first_nearest)


def _fill_empty_clusters(
    members: DataFrame, sizes: list[int]
) -> tuple[DataFrame, list[int]]:
    """Move an outlying department to each empty cluster and return the assignments and sizes."""
    sizes = list(sizes)
    for empty_cluster in [cluster for cluster, size in enumerate(sizes) if size == 0]:
        source_clusters = [cluster for cluster, size in enumerate(sizes) if size > 1]
        outlier = (
            members.filter(col("nearest").isin(source_clusters))
            .orderBy(array_min("squared").desc(), "department_id")
            .first()
        )
        sizes[outlier.nearest] -= 1
        sizes[empty_cluster] += 1
        reassignment = when(
            col("department_id") == outlier.department_id, empty_cluster
        )
        members = members.withColumn("nearest", reassignment.otherwise(col("nearest")))
    return members.select("department_id", col("nearest").alias("cluster")), sizes
