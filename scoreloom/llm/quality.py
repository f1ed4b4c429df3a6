"""Document quality rules based on per-language character and word distributions.

Prose in a given language has a fairly stable distribution of character classes and common words,
unlike link lists, all-caps text and symbol noise. Both histograms of each document are compared
with references fitted on the corpus, using Jensen-Shannon distance.
"""

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    percentile,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from scoreloom.llm.arrays import Lists, lengths_to_offsets, parent_indices
from scoreloom.llm.texts import (
    Words,
    byte_classes,
    chunked_udf,
    lookup_word_indices,
    is_character_start,
    to_struct_array,
    text_chunks,
    sanitise_text,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.workspace import Workspace

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
# Markup and decorative symbols; Unicode categorises some of them as punctuation.
SYMBOLS = "#*$%&|<>"
# Leading and trailing punctuation to strip when normalising words.
_EDGE_PUNCTUATION = ".,;:!?¡¿\"'()[]«»“”„‘’"
# Frequencies are summed as fixed-point integers, so references do not depend on partitioning.
_FREQUENCY_SCALE = 10**6
# Texts that do not match their language are compared with all references, about this many at once.
_REFERENCES_PER_BLOCK = 32

QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, reference_lang string, "
    "char_distance double, word_distance double"
)
_EVALUATION_SCHEMA = f"{QUALITY_SCHEMA}, excess double, reference_docs bigint"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Sampling noise alone gives a histogram of `n` samples a squared distance of about `bins / n`
    from its source, so each squared threshold is increased by `noise_allowance` times that.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.35
    noise_allowance: float = 0.25


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    common_words: int = 24,
    min_documents: int = 10,
) -> DataFrame:
    """Fit per-language reference distributions on all documents that pass the base rules.

    Documents are weighted equally and character frequencies are medians, so a minority of
    low-quality documents does not skew them. Null is treated as its own language. Returns one row
    per language with at least `min_documents`: `lang`, its `docs` count, the median `char_shares`
    of the character classes, its `common_words`, and their `word_shares` followed by the combined
    frequency of all other words.
    """

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield from _compute_frequency_stats(chunk["text"], chunk["lang"], rules)

    with Workspace(docs.sparkSession) as workspace:
        stats = workspace.save(
            docs.select(
                sanitise_text().alias("text"), col("lang").cast("string").alias("lang")
            )
            .mapInArrow(
                compute_partition_stats,
                "lang string, word string, class int, share int, votes bigint",
            )
            .groupBy("lang", "word", "class", "share")
            .agg(F.sum("votes").alias("votes"))
        )
        medians = [
            percentile(when(col("class") == class_id, col("share")), 0.5, col("votes"))
            for class_id in range(len(CHARACTER_CLASSES))
        ]
        char_stats = (
            stats.where(isnull("word"))
            .groupBy("lang")
            .agg(
                array(*medians).alias("chars"),
                (F.sum("votes") / len(medians)).alias("docs"),
            )
            .where(col("docs") >= min_documents)
        )
        rank_window = Window.partitionBy("lang").orderBy(desc("votes"), "word")
        top_words = (
            stats.where(col("word") != "")
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= common_words)
            .groupBy(col("lang").alias("of"))
            .agg(
                sort_array(collect_list(struct("rank", "word", "votes"))).alias("words")
            )
        )
        lang_stats = char_stats.join(
            top_words, col("lang").eqNullSafe(col("of")), "left"
        )
        word_entries = coalesce("words", array())
        word_freqs = transform(
            word_entries,
            lambda entry: entry["votes"] / (col("docs") * _FREQUENCY_SCALE),
        )
        other_freq = 1 - aggregate(word_freqs, lit(0.0), lambda acc, freq: acc + freq)
        references = lang_stats.select(
            "lang",
            col("docs").cast("bigint"),
            transform("chars", lambda per_mille: per_mille / 1000).alias("char_shares"),
            word_entries["word"].alias("common_words"),
            array_append(word_freqs, greatest(other_freq, lit(0.0))).alias(
                "word_shares"
            ),
        )
        return Workspace(docs.sparkSession).save(references)


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the `QUALITY_SCHEMA` columns to documents that have `text` and `lang`.

    `base_failed` flags texts that are too short to evaluate (including null or empty ones) or
    consist mostly of repeated word trigrams. Other texts are `kept` if both distances are within
    the thresholds. A wrong or missing `lang` is not a failure: a text that does not match its own
    language is evaluated against the nearest one, with ties going to the one with most documents.

    If a language is too rare to have a reference, other languages' word frequencies do not apply.
    Unless they match another language, its texts are evaluated on character distance only, with a
    null `word_distance`. Letters and spaces then count as one class, since not all scripts separate
    words with spaces. Without any references, distances are null and only the base rules apply.

    Texts are not truncated, duplicate rows get identical results, empty input returns no rows, and
    existing columns with the same names are overwritten.
    """
    row = col("row")
    for name in StructType.fromDDL(QUALITY_SCHEMA).names:
        row = row.withField(name, col(name))
    return (
        _evaluate_documents(docs, references, rules)
        .select(row.alias("row"))
        .select("row.*")
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with the input columns unchanged."""
    return _evaluate_documents(docs, references, rules).where("kept").select("row.*")


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return each row's distance from the reference distribution: 0 if equal, 1 if disjoint."""

    def entropy(freqs: np.ndarray) -> np.ndarray:
        return -(freqs * np.log2(np.where(freqs > 0, freqs, 1))).sum(axis=-1)

    freqs = _normalise_histograms(histograms)
    divergence = (
        entropy((freqs + reference) / 2) - (entropy(freqs) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _evaluate_documents(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    """Return each document as a `row` struct alongside the `_EVALUATION_SCHEMA` columns."""
    references = fit_references(docs, rules) if references is None else references

    def compute_excess(
        texts: pa.Array, candidates: pa.Array, is_rare: pa.Array
    ) -> pa.Array:
        return _compare_to_references(
            Words.between_spaces(texts), candidates, is_rare, rules
        )["excess"]

    def quality_verdict(
        texts: pa.Array, candidates: pa.Array, is_rare: pa.Array
    ) -> pa.Array:
        words = Words.between_spaces(texts)
        base_metrics = _compute_base_metrics(words, rules)
        comparison = _compare_to_references(words, candidates, is_rare, rules)
        is_unscored = (
            comparison["char_distance"].is_null().to_numpy(zero_copy_only=False)
        )
        passed = ~base_metrics["base_failed"] & (
            is_unscored | (comparison["excess"].to_numpy() <= 1)
        )
        return to_struct_array(**base_metrics, kept=passed, **comparison)

    reference = struct(*references.columns)
    docs_with_references = lookup_join(
        docs.select(struct("*").alias("row"), col("lang").cast("string").alias("lang")),
        references.select("lang", to_json(array(reference)).alias("candidates")),
        ["lang"],
        nulls_match=True,
    ).withColumn("rare", isnull("candidates"))
    udf_args = sanitise_text("row.text"), col("candidates"), col("rare")
    # The generator blocks predicate pushdown, which would evaluate every text twice.
    evaluation = inline(
        array(chunked_udf(quality_verdict, _EVALUATION_SCHEMA)(*udf_args))
    )
    own_lang_results = docs_with_references.select("row", evaluation)
    if not (n_blocks := ceil(references.count() / _REFERENCES_PER_BLOCK)):
        return own_lang_results

    unmatched_docs = Workspace(docs.sparkSession).save(
        docs_with_references.where(
            chunked_udf(compute_excess, "double")(*udf_args) > 1
        ).select("row", "rare", monotonically_increasing_id().alias("number"))
    )
    reference_blocks = references.groupBy(pmod(xxhash64("lang"), lit(n_blocks))).agg(
        to_json(collect_list(reference)).alias("candidates")
    )
    sort_key = struct(
        isnull("word_distance"), "excess", -col("reference_docs"), "reference_lang"
    )
    nearest_lang_results = (
        unmatched_docs.crossJoin(reference_blocks)
        .select("number", "row", evaluation)
        .groupBy("number")
        .agg(min_by(struct(*own_lang_results.columns), sort_key).alias("nearest"))
    )
    return own_lang_results.where(col("excess") <= 1).union(
        nearest_lang_results.select("nearest.*")
    )


def _compute_base_metrics(words: Words, rules: QualityRules) -> dict[str, np.ndarray]:
    data = words.texts.values
    offsets = words.texts.offsets

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.array(
            [np.count_nonzero(text) for text in Lists(mask, offsets)], np.int64
        )

    lines = Words(words.texts, data != 0x0A)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate_line = pd.Index(
        lines.text_of * len(lines.vocabulary) + lines.ids
    ).duplicated()

    starts = words.window_starts(3)
    ids = words.ids
    vocab_size = len(words.vocabulary)
    bigram_ids, _ = pd.factorize(
        (words.text_of[starts] * vocab_size + ids[starts]) * vocab_size
        + ids[starts + 1]
    )
    starts = starts[
        pd.Index(bigram_ids * vocab_size + ids[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True

    n_repeat_words = words.per_text(is_repeated)
    too_repetitive = 100 * n_repeat_words > rules.max_repeated_percent * words.counts
    return {
        "n_words": words.counts,
        "word_chars": count_bytes_per_text(words.inside & is_character_start(data)),
        "n_symbols": count_bytes_per_text(
            np.any([data == symbol for symbol in SYMBOLS.encode()], axis=0)
        ),
        "n_dup_lines": lines.per_text(has_words & is_duplicate_line),
        "n_repeat_words": n_repeat_words,
        "base_failed": (words.counts < rules.min_words) | too_repetitive,
    }


def _character_class(character: str) -> int:
    if character.isspace() or character in SYMBOLS:
        return CHARACTER_CLASSES.index("space" if character.isspace() else "symbol")
    category = unicodedata.category(character)
    class_by_category = {
        "L": "letter",
        "M": "letter",
        "N": "digit",
        "P": "punctuation",
        "S": "symbol",
    }
    class_name = (
        "capital" if category == "Lu" else class_by_category.get(category[0], "other")
    )
    return CHARACTER_CLASSES.index(class_name)


def _character_histograms(texts: Lists) -> np.ndarray:
    n_bins = len(CHARACTER_CLASSES)
    classes = byte_classes(texts.values, _character_class)
    classes[~is_character_start(texts.values)] = n_bins
    classes_per_text = Lists(classes, texts.offsets)
    return np.array(
        [np.bincount(text, minlength=n_bins)[:n_bins] for text in classes_per_text]
    )


def _normalise_vocabulary(words: Words) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words.vocabulary, _EDGE_PUNCTUATION))


def _normalise_histograms(histograms: np.ndarray) -> np.ndarray:
    totals = histograms.sum(axis=-1, keepdims=True)
    return histograms / np.where(totals > 0, totals, 1)


def _compute_frequency_stats(
    texts: pa.Array, langs: pa.Array, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield word frequencies summed per language, then character frequencies per document."""
    words, langs = Words.between_spaces(texts), langs.dictionary_encode(
        null_encoding="encode"
    )
    base_passed = ~_compute_base_metrics(words, rules)["base_failed"]
    lang_ids = langs.indices.to_numpy()

    def build_batch(
        lang: np.ndarray, weights: np.ndarray, word=None, char_class=None, freq=None
    ):
        types = {"word": pa.string(), "class": pa.int32(), "share": pa.int32()}
        columns = {
            name: pa.array(pa.nulls(len(lang)) if values is None else values).cast(
                types[name]
            )
            for name, values in zip(types, (word, char_class, freq), strict=True)
        }
        return pa.record_batch(
            {"lang": langs.dictionary.take(lang), **columns, "votes": weights}
        )

    normalised_vocab = _normalise_vocabulary(words).dictionary_encode()
    word_mask = base_passed[words.text_of]
    text_indices = words.text_of[word_mask]
    word_ids = normalised_vocab.indices.to_numpy()[words.ids[word_mask]]
    group_ids, keys = pd.factorize(
        word_ids.astype(np.int64) * len(langs.dictionary) + lang_ids[text_indices]
    )
    weights = np.bincount(
        group_ids, np.rint(_FREQUENCY_SCALE / words.counts[text_indices])
    ).astype(np.int64)
    word, lang = np.divmod(keys, len(langs.dictionary))
    yield build_batch(lang, weights, word=normalised_vocab.dictionary.take(word))

    per_mille = np.rint(
        1000 * _normalise_histograms(_character_histograms(words.texts)[base_passed])
    ).astype(np.int32)
    row_indices, class_ids = np.indices(per_mille.shape, np.int32).reshape(2, -1)
    ones = np.ones(len(row_indices), np.int64)
    yield build_batch(
        lang_ids[base_passed][row_indices],
        ones,
        char_class=class_ids,
        freq=per_mille.ravel(),
    )


def _compare_to_references(
    words: Words, candidates: pa.Array, is_rare: pa.Array, rules: QualityRules
) -> dict[str, pa.Array]:
    """Return each text's nearest reference among its `candidates` (a JSON list) and both distances.

    `excess` is the larger of the two distance-to-threshold ratios. It is 0 for texts that are too
    short to evaluate, and infinite for other texts without a candidate.
    """

    def score_histograms(
        histograms: np.ndarray, freqs: np.ndarray, threshold: float
    ) -> tuple:
        distance = jensen_shannon_distance(histograms, freqs)
        noise = (
            rules.noise_allowance * len(freqs) / np.maximum(histograms.sum(axis=1), 1)
        )
        return distance, distance / np.sqrt(threshold**2 + noise)

    candidates, is_rare = candidates.dictionary_encode(), is_rare.to_numpy(
        zero_copy_only=False
    )
    blocks = [json.loads(block) for block in candidates.dictionary.to_pylist()]
    too_short = words.counts < max(rules.min_words, 1)
    block_ids = np.where(too_short, -1, candidates.indices.fill_null(-1).to_numpy())
    reference_vocab = {
        word for block in blocks for ref in block for word in ref["common_words"]
    }
    reference_vocab = pd.Index(sorted(reference_vocab))
    word_ids = lookup_word_indices(
        _normalise_vocabulary(words), reference_vocab.tolist()
    )[words.ids]
    word_ids = Lists(
        word_ids[word_ids >= 0], lengths_to_offsets(words.per_text(word_ids >= 0))
    )
    char_counts = _character_histograms(words.texts)
    langs = np.full(len(is_rare), None)
    doc_counts = np.zeros(len(is_rare), np.int64)
    best_scores = np.full((3, len(is_rare)), np.inf)
    best_char_only = np.ones(len(is_rare), bool)

    def update_best_match(reference: dict, text_indices: np.ndarray) -> None:
        char_freqs = _normalise_histograms(np.array(reference["char_shares"]))
        n_bins = len(word_freqs := np.array(reference["word_shares"]))
        word_to_bin = np.full(len(reference_vocab), n_bins - 1)
        word_to_bin[reference_vocab.get_indexer(reference["common_words"])] = np.arange(
            n_bins - 1
        )
        selected_words = word_ids.take(text_indices)
        flat_indices = (
            parent_indices(selected_words.lengths) * n_bins
            + word_to_bin[selected_words.values]
        )
        word_counts = np.bincount(
            flat_indices, minlength=len(text_indices) * n_bins
        ).reshape(-1, n_bins)
        word_counts[:, -1] = words.counts[text_indices] - word_counts[:, :-1].sum(
            axis=1
        )
        char_scores = score_histograms(
            char_counts[text_indices], char_freqs, rules.max_char_distance
        )
        word_scores = score_histograms(word_counts, word_freqs, rules.max_word_distance)
        scores = np.array(
            [char_scores[0], word_scores[0], np.maximum(char_scores[1], word_scores[1])]
        )
        char_only = is_rare[text_indices] & (scores[2] > 1)
        scores[0, char_only], scores[2, char_only] = score_histograms(
            _merge_spaces_into_letters(char_counts[text_indices[char_only]]),
            _merge_spaces_into_letters(char_freqs),
            rules.max_char_distance,
        )
        is_better = np.where(
            char_only == best_char_only[text_indices],
            scores[2] < best_scores[2, text_indices],
            ~char_only,
        )
        text_indices = text_indices[is_better]
        best_scores[:, text_indices], best_char_only[text_indices] = (
            scores[:, is_better],
            char_only[is_better],
        )
        langs[text_indices], doc_counts[text_indices] = (
            reference.get("lang"),
            reference["docs"],
        )

    for block_id, block in enumerate(blocks):
        # JSON serialisation omits `lang` when it is null.
        block.sort(key=lambda ref: (-ref["docs"], "lang" in ref, ref.get("lang")))
        for reference in block:
            update_best_match(reference, np.flatnonzero(block_ids == block_id))
    return {
        "reference_lang": pa.array(langs, pa.string()),
        "char_distance": pa.array(best_scores[0], mask=block_ids < 0),
        "word_distance": pa.array(best_scores[1], mask=best_char_only),
        "excess": pa.array(np.where(too_short, 0, best_scores[2])),
        "reference_docs": pa.array(doc_counts),
    }


def _merge_spaces_into_letters(histograms: np.ndarray) -> np.ndarray:
    """Return character histograms with the space bin merged into the letter bin."""
    letter, space = map(CHARACTER_CLASSES.index, ("letter", "space"))
    merged = histograms.copy()
    merged[..., letter] += merged[..., space]
    return np.delete(merged, space, axis=-1)
