"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps words to grammar symbols and assigns each cue a weight. The grammar then weights the
surrounding clause by whether it is targeted, negated or reported speech. The lexicon is seeded with
a short list in four languages, and can learn words and stems in any language from labelled data.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, log, when, xxhash64

from scoreloom.llm.arrays import Lists, parent_indices
from scoreloom.llm.clause_grammar import ClauseGrammar, Symbol
from scoreloom.llm.clauses import GRAMMAR_WORDS, WORD_TO_SYMBOL, extract_cue_clauses
from scoreloom.llm.disguises import deobfuscate_words
from scoreloom.llm.sampling import bounded_sample
from scoreloom.llm.texts import (
    Words,
    chunked_udf,
    lookup_word_indices,
    to_struct_array,
    text_chunks,
    sanitise_text,
    with_struct_fields,
)
from scoreloom.sources.workspace import Workspace

# Seed insults for the lexicon, in English, German, French and Spanish.
INSULTS = (
    "idiot idiots idiotic moron morons imbecile stupid dumb fool fools loser losers scum scumbag "
    "worthless pathetic disgusting bastard "
    "dummkopf trottel vollidiot arschloch abschaum "
    "idiote imbécile crétin abruti connard "
    "idiota imbécil estúpido estúpida gilipollas"
)
# Common words, weighted to reach the threshold only when they target someone.
AMBIGUOUS_INSULTS = "trash garbage clown jerk creep vermin"

# A term ending in "*" is a stem of one of these lengths and matches any word with that prefix.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
SEED_WEIGHT = 5.0
AMBIGUOUS_WEIGHT = 4.0
# A learned term must multiply a document's odds of being toxic by at least this factor. In a large
# sample even common words correlate with the label and would otherwise be reported as insults.
MIN_ODDS_RATIO = 3
# Sliding window size in words. Longer texts are scored by their most toxic passage of this size.
PASSAGE_WORDS = 300
# Fixed-point scale for comparing passages, so rounding errors do not propagate between texts.
_ODDS_SCALE = 10**9

TOXICITY_SCHEMA = "score double, predicted int, insults bigint, threats bigint"


def _seed_lexicon() -> dict[str, float]:
    cues = f"{INSULTS} {GRAMMAR_WORDS[Symbol.VIOLENCE]} {GRAMMAR_WORDS[Symbol.FINAL_VIOLENCE]}"
    ambiguous = dict.fromkeys(AMBIGUOUS_INSULTS.split(), AMBIGUOUS_WEIGHT)
    return dict.fromkeys(cues.split(), SEED_WEIGHT) | ambiguous


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a text's log-odds are `bias` plus the weighted sum of its term features."""

    lexicon: dict[str, float] = field(default_factory=_seed_lexicon)
    bias: float = -4.5
    grammar: ClauseGrammar = field(default_factory=ClauseGrammar.standard)

    def evidence(self, texts: pa.Array) -> pd.DataFrame:
        """Return the `evidence` feature and insult and threat counts per matched (`text`, `term`).

        The feature is the length-normalised L2 norm of the clause weights in the text's most toxic
        passage. This dampens repeated words and incidental matches in very long texts, and stops
        surrounding text from diluting a toxic passage. Match counts cover the whole text.
        """
        words = Words.alphanumeric(texts)
        vocabulary = deobfuscate_words(
            pc.utf8_lower(words.vocabulary), [*WORD_TO_SYMBOL, *self.lexicon]
        )
        terms = np.array(
            [
                lookup_word_indices(form, list(self.lexicon))
                for form in _iter_words_and_stems(vocabulary)
            ]
        )
        clauses, word_indices = extract_cue_clauses(
            words, vocabulary, (terms >= 0).any(axis=0)
        )
        cue_idx, match_types, clause_weights = self.grammar.matches(clauses)

        cue_terms = terms[:, words.ids[word_indices[cue_idx]]]
        form_idx, match_idx = np.nonzero(cue_terms >= 0)
        is_first_form = form_idx == (cue_terms >= 0).argmax(axis=0)[match_idx]
        word_idx = word_indices[cue_idx][match_idx]
        term_idx = cue_terms[form_idx, match_idx]
        text_idx = words.text_of[word_idx]
        sq_weights = clause_weights[match_idx] ** 2
        is_long = words.counts[text_idx] > PASSAGE_WORDS
        sq_weights[is_long] *= self._in_worst_passage(
            text_idx[is_long], word_idx[is_long], term_idx[is_long], sq_weights[is_long]
        )
        features = pd.DataFrame(
            {
                "text": text_idx,
                "term": term_idx,
                "evidence": sq_weights,
                "insults": is_first_form
                & (match_types[match_idx] == Symbol.INSULT_MATCH),
                "threats": is_first_form
                & (match_types[match_idx] == Symbol.THREAT_MATCH),
            }
        )
        features = features.groupby(["text", "term"], as_index=False).sum()
        length = np.minimum(words.counts[features["text"]], PASSAGE_WORDS)
        features["evidence"] = np.sqrt(features["evidence"] / (1 + length / 100))
        return features

    def _in_worst_passage(
        self,
        text_idx: np.ndarray,
        word_idx: np.ndarray,
        term_idx: np.ndarray,
        sq_weights: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the matches in each text's highest-scoring passage (first on ties).

        The log-odds change only when a match enters or exits the sliding window, so a cumulative
        sum over those events scores every passage.
        """
        deltas = np.rint(sq_weights * _ODDS_SCALE).astype(np.int64)
        entry_events = pd.DataFrame(
            {"text": text_idx, "end": word_idx, "term": term_idx, "gain": deltas}
        )
        exit_events = entry_events.assign(end=word_idx + PASSAGE_WORDS, gain=-deltas)
        events = pd.concat([entry_events, exit_events]).sort_values(
            ["text", "term", "end"]
        )
        weights = np.array([*self.lexicon.values()])[events["term"]]
        term_scores = weights * np.sqrt(
            events["gain"].to_numpy().cumsum() / _ODDS_SCALE
        )
        events["gain"] = np.diff(
            np.rint(term_scores * _ODDS_SCALE).astype(np.int64), prepend=0
        )
        passages = (
            events.groupby(["text", "end"])["gain"]
            .sum()
            .cumsum()
            .reset_index(name="odds")
        )
        most_toxic = passages.groupby("text")["odds"].idxmax()
        end = passages["end"].to_numpy()[most_toxic.loc[text_idx].to_numpy(np.int64)]
        return (word_idx <= end) & (word_idx > end - PASSAGE_WORDS)

    def toxicity_scores(self, texts: pa.Array) -> pa.Array:
        features = self.evidence(texts)

        def sum_by_text(values: pd.Series) -> np.ndarray:
            return np.bincount(features["text"], values, len(texts))

        weights = np.array([*self.lexicon.values()])[features["term"]]
        score = _sigmoid(self.bias + sum_by_text(weights * features["evidence"]))
        return to_struct_array(
            score=score,
            predicted=(score >= 0.5).astype(np.int32),
            insults=sum_by_text(features["insults"]).astype(np.int64),
            threats=sum_by_text(features["threats"]).astype(np.int64),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add the `TOXICITY_SCHEMA` columns, computed solely from each row's full `text`.

    `predicted` is 1 when the score is at least 0.5. Null and empty texts score the same as a text
    with no matches. Rows are scored independently, so duplicates get the same score and empty
    input returns no rows. Existing columns with the same names are replaced.
    """
    score_udf = chunked_udf((model or ToxicityModel()).toxicity_scores, TOXICITY_SCHEMA)
    return with_struct_fields(docs, score_udf(sanitise_text()), TOXICITY_SCHEMA)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Extend the lexicon and fit its weights on `labels`, with `doc_id` and `toxic` (0 or 1).

    Training uses at most `max_examples` labelled documents, sampled by a hash of their id, and at
    most `max_terms` candidate terms. Null labels are skipped, texts are deduplicated, and
    conflicting labels resolve to toxic. Returns the seed model unless both classes are present.
    """
    doc_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    sample_df = bounded_sample(doc_labels_df, max_examples, "doc_id")
    seed_model = ToxicityModel()
    with Workspace(docs.sparkSession) as workspace:
        examples_df = workspace.save(
            docs.select("doc_id", "text")
            .join(broadcast(sample_df), "doc_id")
            .groupBy(xxhash64(sanitise_text()).alias("example"))
            .agg(first(sanitise_text()).alias("text"), F.max("toxic").alias("toxic"))
        )
        targets_df = (
            examples_df.select("example", "toxic")
            .orderBy("example")
            .limit(max_examples)
        )
        targets = targets_df.toArrow().to_pandas().set_index("example")["toxic"]
        if targets.nunique() < 2:
            return seed_model
        candidates = _select_predictive_terms(
            examples_df, float(targets.mean()), max_terms
        )
        model = replace(
            seed_model, lexicon=dict.fromkeys(candidates, 0.0) | seed_model.lexicon
        )
        # The weights are not fitted yet, so use uniform weights to select each text's passage.
        uniform_model = replace(model, lexicon=dict.fromkeys(model.lexicon, 1.0))

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                features = uniform_model.evidence(chunk["text"])
                text_idx = features["text"].to_numpy()
                columns = {"example": chunk["example"]}
                for name, dtype in (("term", np.int32), ("evidence", np.float32)):
                    values = features[name].to_numpy(dtype)
                    columns[name] = Lists.grouped(
                        values, text_idx, len(chunk)
                    ).to_arrow()
                yield pa.record_batch(columns)

        feature_table = (
            examples_df.where(col("example") <= int(targets.index.max()))
            .mapInArrow(
                extract_features,
                "example bigint, term array<int>, evidence array<float>",
            )
            .toArrow()
        )
    return _fit_term_weights(
        model, feature_table.sort_by("example"), targets.to_numpy()
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _iter_words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length (null where a word is too short)."""
    yield vocabulary
    wildcard, separator = (pa.scalar(text, vocabulary.type) for text in ("*", ""))
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        stems = pc.if_else(pc.greater_equal(lengths, length), stems, None)
        yield pc.binary_join_element_wise(stems, wildcard, separator)


def _select_predictive_terms(
    examples_df: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return the words and stems most associated with toxicity, ranked by log-likelihood ratio."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.alphanumeric(chunk["text"])
            labels = chunk["toxic"].to_numpy()
            word_ids, text_idx = np.divmod(
                pd.unique(words.ids * len(labels) + words.text_of), len(labels)
            )
            for form in _iter_words_and_stems(pc.utf8_lower(words.vocabulary)):
                form = form.dictionary_encode(null_encoding="encode")
                terms = form.indices.to_numpy().astype(np.int64)[word_ids]
                term_idx, doc_idx = np.divmod(
                    pd.unique(terms * len(labels) + text_idx), len(labels)
                )
                counts = [
                    np.bincount(term_idx),
                    np.bincount(term_idx, labels[doc_idx]).astype(np.int64),
                ]
                columns = [form.dictionary.cast(pa.string()), *counts]
                yield pa.record_batch(columns, ["term", "holders", "toxic"])

    def log_ratio(observed, expected_rate: float):
        return when(
            observed > 0, observed * log(observed / doc_count / expected_rate)
        ).otherwise(0)

    doc_count = col("holders")
    toxic_count = col("toxic")
    llr = log_ratio(toxic_count, base_rate) + log_ratio(
        doc_count - toxic_count, 1 - base_rate
    )
    min_odds = MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    ranked_terms_df = (
        examples_df.mapInArrow(
            count_doc_frequencies, "term string, holders bigint, toxic bigint"
        )
        .where(~col("term").isin(*WORD_TO_SYMBOL))
        .groupBy("term")
        .agg(F.sum(doc_count).alias("holders"), F.sum(toxic_count).alias("toxic"))
        .where(
            (toxic_count >= 2) & (toxic_count >= min_odds * (doc_count - toxic_count))
        )
        .orderBy(llr.desc(), "term")
    )
    return [row.term for row in ranked_terms_df.limit(max_terms).collect()]


def _fit_term_weights(
    model: ToxicityModel,
    examples: pa.Table,
    labels: np.ndarray,
    l1_penalty: float = 0.25,
    num_steps: int = 600,
) -> ToxicityModel:
    """Fit a logistic regression with non-negative weights using adaptive gradient descent.

    An L1 penalty regularises each weight towards its initial value. Redundant terms therefore stay
    at zero and are dropped, and unseen seed terms keep their weight.
    """
    terms = Lists.from_arrow(examples["term"].combine_chunks())
    example_idx = parent_indices(terms.lengths)
    term_idx = terms.values.astype(np.int64)
    features = examples["evidence"].combine_chunks().flatten().to_numpy()
    initial = np.array([*model.lexicon.values(), model.bias])
    weights = initial
    momentum = np.zeros_like(initial)
    second_moment = np.zeros_like(initial)
    for step in range(num_steps):
        log_odds = weights[-1] + np.bincount(
            example_idx, weights[term_idx] * features, len(labels)
        )
        error = _sigmoid(log_odds) - labels
        grad = np.r_[
            np.bincount(term_idx, error[example_idx] * features, len(initial) - 1),
            error.sum(),
        ]
        momentum = 0.8 * momentum + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        step_size = (
            0.3 * (1 - step / num_steps) / np.sqrt(second_moment + l1_penalty**2)
        )
        delta = weights - step_size * momentum - initial
        weights = initial + np.sign(delta) * np.maximum(
            np.abs(delta) - step_size * l1_penalty, 0
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    fitted = zip(model.lexicon, weights[:-1].tolist(), strict=True)
    lexicon = {term: weight for term, weight in fitted if weight > 0}
    return replace(model, lexicon=lexicon, bias=float(weights[-1]))
