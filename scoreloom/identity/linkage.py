"""Probabilistic record linkage of staged rows without a usable id to stored students.

Rows are never paired with every student in a block. Students are grouped by every combination of
match fields, and each row looks up its own blocking keys. A student can only be linked if no other
student matches the row on all the same fields. Blocking finds every such student, regardless of
table size or skew in names and schools. For all other candidates, competing matches are counted.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    log2,
    when,
    xxhash64,
)

from scoreloom.functions.feed import to_stored_columns
from scoreloom.functions.literals import collection_literal
from scoreloom.identity.match_weights import (
    MATCH_FIELDS,
    HOUSEHOLD_FIELDS,
    FUZZY_NAME_KEYS,
    NAMES,
    MatchWeights,
    with_known_name_flags,
    with_match_features,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.latest import latest_per_key
from scoreloom.sources.tables import (
    Model,
    read_model,
    read_table,
    save_parameters,
    table_path,
)
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

LINK_PROBABILITY = 0.9
REVIEW_PROBABILITY = 0.1
# Assumed probabilities that a person has a stored sibling, and that such a sibling is a twin.
SIBLING_RATE = 0.2
TWIN_RATE = 0.03

# A row and a student are compared if they share an email or phone number, any two or more match
# fields, or a school, one exact name and a fuzzy key of the other name.
BLOCKING_RULES = (
    ("email",),
    ("phone",),
    *(
        rule
        for size in range(2, len(MATCH_FIELDS) + 1)
        for rule in combinations(MATCH_FIELDS, size)
    ),
    *(
        ("school_code", exact_field, f"{fuzzy_field}_{fuzzy_key}")
        for exact_field, fuzzy_field in (NAMES, NAMES[::-1])
        for fuzzy_key in FUZZY_NAME_KEYS
    ),
)


def link_rows(
    model: Model, staged_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, MatchWeights]:
    """Return a match result per staged row with a missing or unknown id, and the learned weights."""
    # Stored rows that share an id are the same person, so they do not compete for a link.
    person_hash = xxhash64("cb_id", when(isnull("cb_id"), col("student_key"))).alias(
        "person"
    )
    students = model.students.join(model.demographics, "student_key", "left")
    students = workspace.save(
        with_match_features(
            students.select("student_key", "cb_id", person_hash, *MATCH_FIELDS),
            "theirs",
        )
    )
    staged_features = with_match_features(
        staged_df.select("row_id", *to_stored_columns("cb_id", *MATCH_FIELDS)), "ours"
    )
    students_by_id = latest_per_key(students, ["cb_id"], ["student_key"], ["theirs"])
    staged_features = workspace.save(
        lookup_join(
            with_known_name_flags(staged_features, students), students_by_id, ["cb_id"]
        )
    )
    weights = MatchWeights.learn(staged_features, students)

    reason = when(isnull("cb_id"), "missing_id").otherwise("unknown_id")
    unmatched_df = staged_features.filter(isnull("student_key")).select(
        "row_id", reason.alias("reason"), "ours"
    )
    candidates = unmatched_df.join(
        _candidates(unmatched_df, students), "row_id", "left"
    )
    pairs = lookup_join(candidates, students, ["student_key"])
    best_candidates = workspace.save(_select_best_candidates(pairs, weights))
    return (
        _classify_matches(best_candidates, _estimate_priors(best_candidates)),
        weights,
    )


def _candidates(unmatched_df: DataFrame, students: DataFrame) -> DataFrame:
    """Return one representative student per row and block, with the block size in `persons`.

    A student found in several blocks gets the smallest block size.
    """

    def explode_blocking_keys(df: DataFrame, struct_name: str) -> DataFrame:
        key_exprs = []
        for rule_index, rule in enumerate(BLOCKING_RULES):
            fields = [f"{struct_name}.{field}" for field in rule]
            all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in fields)
            key_exprs.append(
                f"if({all_not_null}, xxhash64({rule_index}, {', '.join(fields)}), NULL)"
            )
        exploded_df = df.withColumn(
            "key", expr(f"explode(array({', '.join(key_exprs)}))")
        )
        return exploded_df.dropna(subset="key")

    blocks = (
        explode_blocking_keys(students, "theirs")
        .groupBy("key")
        .agg(
            F.max("student_key").alias("student_key"),
            count_distinct("person").alias("persons"),
        )
    )
    # Use a sort-merge join: size estimates ignore the explode, so Spark would broadcast too readily.
    return (
        lookup_join(
            explode_blocking_keys(unmatched_df, "ours"),
            blocks.hint("merge"),
            ["key"],
            "inner",
        )
        .groupBy("row_id", "student_key")
        .agg(F.min("persons").alias("persons"))
    )


def _select_best_candidates(pairs: DataFrame, weights: MatchWeights) -> DataFrame:
    """Select each row's top candidate by `evidence`, with the total over all in `all_evidence`.

    Evidence is the likelihood ratio of a match versus a new person who resembles the candidate by
    chance or as a sibling. Without the sibling term, a shared household would link every sibling.
    """
    match_weight = when(isnotnull("student_key"), weights.of(*MATCH_FIELDS))
    twin_factor = TWIN_RATE * F.pow(2, weights.of("birth_date")) + (1 - TWIN_RATE)
    sibling_term = SIBLING_RATE * twin_factor * F.pow(2, weights.of(*HOUSEHOLD_FIELDS))
    evidence = coalesce(
        F.pow(2, match_weight) / (weights.population + sibling_term), lit(0.0)
    )
    scored_pairs = pairs.withColumns(
        {"match_weight": match_weight, "evidence": evidence}
    )

    row_keys = ["row_id", "reason"]
    value_columns = ["cb_id", "match_weight"]
    sort_columns = ["evidence", "student_key"]
    best_per_person = latest_per_key(
        scored_pairs, [*row_keys, "person"], sort_columns, [*value_columns, "persons"]
    )
    all_evidence = F.sum(col("evidence") * coalesce("persons", lit(0)))
    return latest_per_key(
        best_per_person,
        row_keys,
        sort_columns,
        value_columns,
        all_evidence=all_evidence,
    )


def _estimate_priors(best_candidates: DataFrame) -> dict[str, float]:
    """Estimate the prior match probability for each `reason` by expectation-maximisation.

    This runs on the driver over a histogram of rounded log2 evidence, a few hundred rows at most.
    """
    evidence_bucket = F.round(log2(col("all_evidence") + 1e-9)).alias("bit")
    histogram = sorted(
        best_candidates.groupBy("reason", evidence_bucket).count().collect()
    )
    priors = {}
    for reason in {row.reason for row in histogram}:
        bits, counts = np.array(
            [row[1:] for row in histogram if row.reason == reason]
        ).T
        prior = 0.5
        for _ in range(200):
            posterior = prior * 2**bits / (prior * 2**bits + 1 - prior)
            prior = (counts @ posterior + 0.5) / (counts.sum() + 1)
        priors[reason] = float(prior)
    return priors


def _classify_matches(
    best_candidates: DataFrame, priors: dict[str, float]
) -> DataFrame:
    prior = collection_literal(priors, "map<string, double>")[col("reason")]
    normaliser = col("all_evidence") + (1 - prior) / prior
    probability = col("evidence") / normaliser
    status = (
        when(probability >= LINK_PROBABILITY, "linked")
        .when(col("all_evidence") / normaliser >= REVIEW_PROBABILITY, "review")
        .otherwise("no_match")
    )
    return best_candidates.select(
        "row_id",
        "reason",
        status.alias("status"),
        *[
            when(status != "no_match", col(key)).alias(key)
            for key in ("student_key", "cb_id")
        ],
        F.round("match_weight", 6).alias("match_weight"),
        F.round(probability, 6).alias("match_probability"),
    )


def probabilistic_student_linkage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link staged rows with a missing or unknown id to stored students.

    A row is 'linked' if its best candidate has a match probability of at least 0.9. Otherwise it
    is marked for 'review' with that candidate if the probability of matching any stored student is
    at least 0.1, or as 'no_match' if not. The results and learned weights are written as tables.
    """
    output = resolve_output_folder(spark, "student_linkage", output)
    model = read_model(spark, data_dir)
    staged_df = read_table(spark, data_dir, "feed_staged")
    with Workspace(spark) as workspace:
        links, weights = link_rows(model, staged_df, workspace)
        save_parameters(
            spark,
            [(*outcome, bits) for outcome, bits in weights.bits.items()],
            "detail string, level string, bits double",
            table_path(output, "match_weights"),
        )
        return save_table(links, table_path(output, "links"))
