"""K-means clustering of students by relative skill strengths.

A profile is a student's seven subscores centred on their own mean. Profiles are scaled by seven to
make them integers, so sums are exact and the clusters do not depend on row order.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, lit

from scoreloom.models.total_estimate import has_valid_skill_scores
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.ranking import id_blocks, with_preceding_weight
from scoreloom.reports.students import get_latest_scores
from scoreloom.schema import MATH_SKILLS, SKILLS, names
from scoreloom.sources.tables import (
    Model,
    read_model,
    save_parameters,
    create_local_table,
    table_path,
)
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

NUM_CLUSTERS = 4
MAX_ITERATIONS = 50
# Training stops when an iteration reduces the sum of squared distances by less than this fraction.
MIN_IMPROVEMENT = 1e-3

_SKILLS = names(SKILLS)
_SCALE = len(_SKILLS)

Centroids = dict[int, np.ndarray]


def _build_skill_profiles(model: Model) -> DataFrame:
    profile_exprs = [
        f"{_SCALE} * {skill} - ({' + '.join(_SKILLS)}) AS {skill}" for skill in _SKILLS
    ]
    return (
        get_latest_scores(model.scores, _SKILLS)
        .filter(has_valid_skill_scores())
        .join(model.students.select("student_key"), "student_key")
        .selectExpr("student_key", "score_key", *profile_exprs)
    )


def _init_clusters_by_math(students: DataFrame) -> DataFrame:
    """Initialise `cluster_id` by ranking students into equal buckets of relative math strength.

    Iterations never increase the sum of squared distances, so the result is no worse than this split.
    """
    students = students.withColumn("math_lead", F.expr(" + ".join(names(MATH_SKILLS))))
    # Safe to collect: the subscore scale limits `math_lead` to a few hundred distinct values.
    lead_counts = dict(sorted(students.groupBy("math_lead").count().collect()))
    *offsets, num_students = accumulate(lead_counts.values(), initial=0)
    lead_offsets = create_local_table(
        students.sparkSession,
        zip(lead_counts, offsets, strict=True),
        "math_lead int, start bigint",
    )
    ranked = with_preceding_weight(
        students, ["math_lead"], id_blocks("student_key"), col("student_key"), lit(1)
    )
    bucket_size, remainder = divmod(num_students, NUM_CLUSTERS)
    position = col("start") + col("weight_before")
    boundary_flags = [
        (position >= k * bucket_size + min(k, remainder)).cast("int")
        for k in range(1, NUM_CLUSTERS)
    ]
    return lookup_join(ranked, lead_offsets, ["math_lead"]).withColumns(
        {"cluster_id": sum(boundary_flags), "count": lit(1)}
    )


def _compute_centroids_and_cost(assignments: DataFrame) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the within-cluster sum of squared distances."""
    squared_norm = " + ".join(f"{skill} * {skill}" for skill in _SKILLS)
    sum_exprs = [
        "count",
        f"double(count) * ({squared_norm})",
        *[f"count * {skill}" for skill in _SKILLS],
    ]
    rows = (
        assignments.groupBy("cluster_id")
        .agg(*[F.expr(f"sum({expr})") for expr in sum_exprs])
        .collect()
    )
    centroids, cost = {}, 0.0
    for cluster, count, sum_squares, *skill_sums in sorted(rows):
        centroids[cluster] = np.array(skill_sums) / count
        cost += sum_squares - count * centroids[cluster] @ centroids[cluster]
    return centroids, cost


def _squared_distances(centroids: Centroids) -> Column:
    """Return a profile's squared distance to each centroid, using infinity for empty clusters."""

    def squared_distance(cluster: int) -> str:
        if cluster not in centroids:
            return "double('inf')"
        means = zip(_SKILLS, centroids[cluster].tolist(), strict=True)
        return " + ".join(
            "({0} - {1!r}D) * ({0} - {1!r}D)".format(*mean) for mean in means
        )

    return F.expr(f"array({', '.join(map(squared_distance, range(NUM_CLUSTERS)))})")


def _nearest(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_clusters(students: DataFrame, workspace: Workspace) -> tuple[Column, Centroids]:
    """Fit k-means and return the cluster assignment expression and the centroids.

    Iterations run over distinct profiles, whose number is bounded by the subscore scale.
    """
    centroids, cost = _compute_centroids_and_cost(_init_clusters_by_math(students))
    profiles = workspace.save(students.groupBy(*_SKILLS).count())
    for _ in range(MAX_ITERATIONS):
        assignment = _nearest(centroids)
        previous_cost = cost
        centroids, cost = _compute_centroids_and_cost(
            profiles.withColumn("cluster_id", assignment)
        )
        if previous_cost - cost <= MIN_IMPROVEMENT * abs(previous_cost):
            break
    return assignment, centroids


def skill_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each student to one of four skill profile clusters and save the centroids."""
    output = resolve_output_folder(spark, "skill_profile_clusters", output)
    with Workspace(spark) as workspace:
        students = workspace.save(_build_skill_profiles(read_model(spark, data_dir)))
        assignment, centroids = fit_clusters(students, workspace)
        save_parameters(
            spark,
            [
                (cluster, *(centroid / _SCALE).tolist())
                for cluster, centroid in centroids.items()
            ],
            ", ".join(["cluster_id int", *[f"{skill} double" for skill in _SKILLS]]),
            table_path(output, "mean_profiles"),
        )
        distance = _squared_distances(centroids)[col("cluster_id")] / _SCALE**2
        members = students.withColumn("cluster_id", assignment).select(
            "student_key", "score_key", "cluster_id", distance.alias("squared_distance")
        )
        return save_table(members, table_path(output, "members"))
