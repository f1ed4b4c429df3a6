"""Match weights that score field agreement and disagreement for probabilistic record linkage.

Following Fellegi and Sunter ("A theory for record linkage", 1969), a weight is the log ratio of an
outcome's probability among matches (m) to its probability among non-matches (u). m is estimated
from staged rows whose id is already stored. u is computed exactly from value frequencies.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    left,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    right,
    soundex,
    struct,
    translate,
    trim,
    when,
)

from scoreloom.functions.codes import normalise_school_code
from scoreloom.functions.dates import real_date
from scoreloom.functions.literals import collection_literal
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.workspace import run_concurrently

PERSONAL_FIELDS = ("first_name", "birth_date")
HOUSEHOLD_FIELDS = ("last_name", "school_code", "email", "phone")
MATCH_FIELDS = (*PERSONAL_FIELDS, *HOUSEHOLD_FIELDS)
NAMES = ("first_name", "last_name")
# Name keys that can still match after a typo: Soundex code, prefix and suffix.
FUZZY_NAME_KEYS = ("sound", "start", "end")

PLACEHOLDER_BIRTH_DATE = "1900-01-01"
# Lower bound on m probabilities, because rows without an id have more data entry errors than
# the rows used for training.
MIN_ERROR_RATE = 0.001
# Assumed fraction of unknown names (held by no stored student) that are typos of a known name.
# A non-match would need the same typo, so this is nearly as strong evidence as exact agreement.
MISSPELLING_RATE = 0.5

_COMPARISON_LEVELS = ("same", "similar", "different")
# Names are similar if they share a Soundex code or are one edit apart. The u probability of that
# level is estimated from Soundex alone. Other fields are only ever the same or different.
_PHONETIC_FIELDS = {name: f"{name}_sound" for name in NAMES}
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüý"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuy"


def with_match_features(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the match fields with a struct of normalised features, null where unusable."""

    def normalise_name(column: str) -> Column:
        return regexp_replace(
            translate(lower(column), _ACCENTED, _UNACCENTED), r"\P{L}", ""
        )

    birth_date = trim("birth_date")
    normalised = {
        "first_name": normalise_name("first_name"),
        "birth_date": when(
            birth_date != PLACEHOLDER_BIRTH_DATE, real_date(birth_date).cast("string")
        ),
        "last_name": normalise_name("last_name"),
        "school_code": normalise_school_code("school_code"),
        "email": lower(trim("email")),
        "phone": regexp_replace("phone", "[^0-9]", ""),
    }
    features = {field: col(field) for field in MATCH_FIELDS}
    for field in NAMES:
        name_col = col(field)
        fuzzy_values = (
            soundex(name_col),
            left(name_col, lit(2)),
            right(name_col, lit(2)),
        )
        features |= {
            f"{field}_{key}": value
            for key, value in zip(FUZZY_NAME_KEYS, fuzzy_values, strict=True)
        }
    feature_cols = [
        when(value != "", value).alias(feature) for feature, value in features.items()
    ]
    return (
        df.withColumns(normalised)
        .withColumn(output_col, struct(*feature_cols))
        .drop(*MATCH_FIELDS)
    )


def with_known_name_flags(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add flags to the `ours` struct for whether each name occurs exactly in `stored_df`."""
    for field in NAMES:
        known_names_df = stored_df.select(
            col(f"theirs.{field}"), lit(True).alias("known")
        ).distinct()
        staged_df = lookup_join(
            staged_df.withColumn(field, col(f"ours.{field}")), known_names_df, [field]
        )
        flagged_features = col("ours").withField(f"{field}_known", isnotnull("known"))
        staged_df = staged_df.withColumn("ours", flagged_features).drop(field, "known")
    return staged_df


def _comparison_level(field: str) -> Column:
    """Return a field's comparison level between `ours` and `theirs`, or null if either is null."""
    staged_value = col(f"ours.{field}")
    stored_value = col(f"theirs.{field}")
    level = when(staged_value == stored_value, "same")
    if field in NAMES:
        is_phonetic_match = col(f"ours.{_PHONETIC_FIELDS[field]}") == col(
            f"theirs.{_PHONETIC_FIELDS[field]}"
        )
        is_single_edit = levenshtein(staged_value, stored_value, 1) == 1
        level = level.when(is_single_edit & ~col(f"ours.{field}_known"), "misspelt")
        level = level.when(is_phonetic_match | is_single_edit, "similar")
    return level.when(staged_value != stored_value, "different")


@dataclass(frozen=True)
class MatchWeights:
    """Log2 weights (`bits`) by field and comparison level, and the candidate population size."""

    bits: dict[tuple[str, str], float]
    population: int

    @classmethod
    def learn(cls, staged_df: DataFrame, stored_df: DataFrame) -> "MatchWeights":
        """Estimate match weights from staged rows and stored students.

        Staged rows have the feature struct `ours`, plus `theirs` if their id is already stored.
        Every row of `stored_df` has `theirs`.
        """
        match_counts, chance_agreements, population = run_concurrently(
            staged_df.sparkSession,
            _count_known_match_levels(staged_df).collect,
            _count_chance_agreements(staged_df, stored_df).collect,
            stored_df.count,
        )
        match_counts = {(field, level): count for field, level, count in match_counts}
        chance_agreements = {
            feature: (n_agreeing, n_pairs)
            for feature, n_agreeing, n_pairs in chance_agreements
        }

        weights = {}
        for field in MATCH_FIELDS:
            n_exact, n_pairs = chance_agreements.get(field, (0, 0))
            n_similar, _ = chance_agreements.get(
                _PHONETIC_FIELDS.get(field, field), (0, 0)
            )
            u_probs = _smoothed_probabilities(
                [n_exact, n_similar - n_exact, n_pairs - n_similar]
            )
            m_probs = _smoothed_probabilities(
                [match_counts.get((field, level), 0) for level in _COMPARISON_LEVELS]
            )
            ratios = np.maximum(m_probs, MIN_ERROR_RATE) / u_probs
            for level, ratio in zip(_COMPARISON_LEVELS, ratios, strict=True):
                if level != "similar" or field in _PHONETIC_FIELDS:
                    weights[field, level] = float(np.log2(ratio))
        for name in NAMES:
            weights[name, "misspelt"] = weights[name, "same"] + float(
                np.log2(MISSPELLING_RATE)
            )
        return cls(weights, max(population, 1))

    def of(self, *fields: str) -> Column:
        """Sum the weights of the given fields for a record pair. Null fields contribute zero."""
        weights = []
        for field in fields:
            by_level = {
                level: bits
                for (weight_field, level), bits in self.bits.items()
                if weight_field == field
            }
            weight = collection_literal(by_level, "map<string, double>")[
                _comparison_level(field)
            ]
            weights.append(coalesce(weight, lit(0.0)))
        return sum(weights)


def _count_known_match_levels(staged_df: DataFrame) -> DataFrame:
    levels_df = staged_df.dropna(subset="theirs").select(
        [_comparison_level(field).alias(field) for field in MATCH_FIELDS]
    )
    return (
        levels_df.unpivot([], list(MATCH_FIELDS), "detail", "level")
        .groupBy("detail", "level")
        .count()
    )


def _count_chance_agreements(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count agreeing and total staged/stored pairs per feature, without a cross join."""
    features_df = staged_df.select("ours.*", lit(True).alias("staged")).unionByName(
        stored_df.select("theirs.*", lit(False).alias("staged")),
        allowMissingColumns=True,
    )
    return (
        features_df.unpivot(
            "staged", [*MATCH_FIELDS, *_PHONETIC_FIELDS.values()], "trait", "value"
        )
        .dropna()
        .groupBy("trait", "value")
        .agg(
            count_if("staged").cast("double").alias("ours"),
            count_if(~col("staged")).alias("theirs"),
        )
        .groupBy("trait")
        .agg(F.sum(col("ours") * col("theirs")), F.sum("ours") * F.sum("theirs"))
    )


def _smoothed_probabilities(counts: list[float]) -> np.ndarray:
    smoothed = np.array(counts) + 0.5
    return smoothed / smoothed.sum()
