"""Licence detection using the Dice coefficient of word bigrams.

A notice is usually a small part of a long document, so templates are compared with passages
(spans with a high density of template bigrams) rather than whole texts. To reach a Dice coefficient
of `t`, a passage must share at least `t / (2 - t)` of a template's bigrams, and have at most
`(2 - t) / t` times as many. These size bounds prune nearly all passage-template pairs before any
coefficient is computed.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scoreloom.llm.arrays import Lists, parent_indices, concat_ranges, run_offsets
from scoreloom.llm.licence_templates import LicenceTemplate, standard_templates
from scoreloom.llm.texts import (
    Words,
    chunked_udf,
    lookup_word_indices,
    sanitise_text,
    with_struct_fields,
)

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
    "v": "version",
    "ver": "version",
}

LICENCE_SCHEMA = (
    "licence string, category string, dice double, matches array<struct<licence: string, "
    "category: string, dice: double, first_word: bigint, n_words: bigint>>"
)
_EPSILON = 1e-9


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the `LICENCE_SCHEMA` columns: the best licence match and all `matches` for each `text`.

    Each text is tokenised into lower-case alphanumeric words and scanned in full. `first_word` is a
    zero-based word index. Overlapping matches are resolved by the highest shared bigram count times
    Dice, with ties broken by earliest passage, then smallest template, then template order.
    A null, empty or unmatched text gets a null licence, a `dice` of 0 and no matches. Rows are
    scanned independently, so duplicates get identical results and empty input returns no rows.
    Existing columns with the same names are overwritten.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_dice
    )
    result_type = to_arrow_type(StructType.fromDDL(LICENCE_SCHEMA))

    def licence_scan(texts: pa.Array) -> pa.Array:
        results = index.matches(texts)
        rows = [
            (*(hits[0][:3] if hits else (None, None, 0.0)), hits) for hits in results
        ]
        return pa.array(rows, result_type)

    return with_struct_fields(
        docs, chunked_udf(licence_scan, LICENCE_SCHEMA)(sanitise_text()), LICENCE_SCHEMA
    )


class _Match(NamedTuple):
    """A template match spanning bigrams `first..last` of a chunk.

    `weakness` is the negated match score, so the best match sorts first.
    """

    weakness: float
    first: int
    template: int
    last: int
    dice: float


class TemplateIndex:
    """An inverted index from bigrams to licence templates, with templates sorted by size."""

    def __init__(self, templates: Sequence[LicenceTemplate], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        words = Words.alphanumeric(
            pa.array([template.text for template in templates], pa.string())
        )
        if not len(words) or words.counts.min() < 2:
            raise ValueError("templates of at least two words each are needed")
        self.min_dice = min_dice
        self.vocabulary = pc.unique(_normalise_words(words))
        positions, keys = self._bigram_keys(words)
        bigram_ids, unique_keys = pd.factorize(keys)
        template_ids, bigram_ids = np.unique(
            [words.text_of[positions], bigram_ids], axis=1
        )
        sizes = np.bincount(template_ids)
        order = np.argsort(sizes, kind="stable")
        self.templates = [templates[i] for i in order]
        self.sizes = sizes[order]
        self.needed = np.ceil(self.sizes * min_dice / (2 - min_dice) - _EPSILON)
        self.longest = np.floor(self.sizes * (2 - min_dice) / min_dice + _EPSILON)
        self.longest += (words.counts - 1)[order] - self.sizes
        self.bigrams = pd.Index(unique_keys)
        self.members = np.zeros((len(templates), len(unique_keys)), bool)
        self.members[np.argsort(order)[template_ids], bigram_ids] = True
        self.postings = np.flatnonzero(self.members.T)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the non-overlapping matches for each text, highest score first."""
        words = Words.alphanumeric(texts)
        positions, keys = self._bigram_keys(words)
        bigrams = self.bigrams.get_indexer(keys)
        positions = positions[bigrams >= 0]
        bigrams = bigrams[bigrams >= 0]

        matches = []
        # Larger templates tolerate longer gaps, so passages are split separately per size tier.
        for tier in pairwise(run_offsets(np.log2(self.sizes) // 2)):
            max_gap = (self.longest - self.sizes)[slice(*tier)].max()
            gap_counts = np.cumsum(np.diff(positions, prepend=0) > max_gap + 1)
            passage_offsets = run_offsets(words.text_of[positions], gap_counts)
            for passage, template in self._candidates(
                Lists(bigrams, passage_offsets), *tier
            ):
                hits = slice(passage_offsets[passage], passage_offsets[passage + 1])
                mask = self.members[template, bigrams[hits]]
                matches += self._verify(
                    template, positions[hits][mask], bigrams[hits][mask], words
                )

        results = [[] for _ in range(len(texts))]
        covered = np.zeros(len(words), bool)
        for match in sorted(matches):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                text_id = words.text_of[match.first]
                template = self.templates[match.template]
                span = (
                    match.first - words.offsets[text_id],
                    match.last - match.first + 2,
                )
                results[text_id].append(
                    (template.licence, template.category, match.dice, *span)
                )
        return results

    def _bigram_keys(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and keys of bigrams with both words in the template vocabulary."""
        word_ids = lookup_word_indices(_normalise_words(words), self.vocabulary)[
            words.ids
        ]
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        positions = positions[words.text_of[positions] == words.text_of[positions + 1]]
        return (
            positions,
            word_ids[positions] * len(self.vocabulary) + word_ids[positions + 1],
        )

    def _candidates(
        self, passages: Lists, start: int, stop: int
    ) -> Iterator[tuple[int, int]]:
        """Return (passage, template) pairs with enough overlap, for templates in `start:stop`."""
        n_templates = len(self.templates)
        n_bigrams = len(self.bigrams)
        unique_keys = pd.unique(
            parent_indices(passages.lengths) * n_bigrams + passages.values
        )
        passage_ids, bigram_ids = np.divmod(unique_keys, n_bigrams)
        upper_bounds = np.searchsorted(self.needed, np.bincount(passage_ids), "right")[
            passage_ids
        ]
        upper_bounds = upper_bounds.clip(start, stop)
        offsets = np.searchsorted(self.postings, bigram_ids * n_templates + start)
        lengths = (
            np.searchsorted(self.postings, bigram_ids * n_templates + upper_bounds)
            - offsets
        )
        template_ids = self.postings[concat_ranges(offsets, lengths)] % n_templates
        pairs = np.sort(passage_ids.repeat(lengths) * n_templates + template_ids)
        runs = run_offsets(pairs)
        passage_ids, template_ids = np.divmod(pairs[runs[:-1]], n_templates)
        eligible = np.diff(runs) >= self.needed[template_ids]
        return zip(
            passage_ids[eligible].tolist(), template_ids[eligible].tolist(), strict=True
        )

    def _verify(
        self, template_id: int, hits: np.ndarray, bigrams: np.ndarray, words: Words
    ) -> Iterator[_Match]:
        """Yield the spans of a passage that best match a template and reach `min_dice`."""
        hits = hits.tolist()
        bigrams = bigrams.tolist()
        first = 0
        while first < len(hits):
            last = self._best_end(template_id, hits, bigrams, first)
            end = hits[last]
            if self.templates[template_id].notice:
                text_end = int(words.offsets[words.text_of[end] + 1]) - 2
                end = min(
                    max(end, hits[first] + int(self.sizes[template_id]) - 1), text_end
                )
                last = bisect_right(hits, end) - 1
            overlap = len(set(bigrams[first : last + 1]))
            if overlap >= self.needed[template_id]:
                misses = set(range(hits[first], end + 1)) - set(hits[first : last + 1])
                span_size = overlap + len(
                    {(words.ids[pos], words.ids[pos + 1]) for pos in misses}
                )
                dice = 2 * overlap / (span_size + int(self.sizes[template_id]))
                if dice >= self.min_dice - _EPSILON:
                    yield _Match(-overlap * dice, hits[first], template_id, end, dice)
                    first = last
            first += 1

    def _best_end(
        self, template_id: int, hits: list[int], bigrams: list[int], first: int
    ) -> int:
        """Return the index of the last hit in the best-scoring span that starts at `first`.

        New template bigrams raise the score and misses lower it, weighted by the Dice threshold.
        """
        reward = 2 - self.min_dice
        penalty = self.min_dice
        seen = {bigrams[first]}
        score, best_score, last = reward, reward, first
        for i in range(first + 1, len(hits)):
            score -= penalty * (hits[i] - hits[i - 1] - 1)
            if score <= 0 or hits[i] - hits[first] >= self.longest[template_id]:
                break
            score += reward * (bigrams[i] not in seen)
            seen.add(bigrams[i])
            if score > best_score:
                best_score, last = score, i
        return last


def _normalise_words(words: Words) -> pa.Array:
    lowered = pc.utf8_lower(words.vocabulary)
    indices = pc.index_in(
        lowered, value_set=pa.array(list(SPELLING_VARIANTS), lowered.type)
    )
    return pc.coalesce(
        pa.array(list(SPELLING_VARIANTS.values()), lowered.type).take(indices), lowered
    )
