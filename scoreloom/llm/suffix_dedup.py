"""Cross-document substring deduplication using a sparse suffix array.

Only one suffix is indexed per window of `min_words` words: the one whose prefix (its first few
words) has the lowest hash. This minimiser depends only on the window's content, so identical
windows select the same suffix and no match is missed, although only about one position in
eighteen is indexed.

1. Count the prefix hashes (the `head` column) without shuffling any text, and drop those that
   occur in only one document.
2. Sort the remaining suffixes. Compare each with its neighbours word by word, and extend the match
   left and right over the windows that selected the suffix.
3. Match the remaining windows by hash. Identical windows are not always adjacent, for example when
   a skewed prefix is salted across many tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from scoreloom.llm.arrays import (
    Lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from scoreloom.llm.texts import Words, chunked_udf, text_chunks, sanitise_text
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.workspace import Workspace

# To limit skew, a prefix shared by more documents is salted into buckets of about this size.
DOCUMENTS_PER_SALT = 256

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_DEDUP_RESULT_SCHEMA = f"text string, removed_words bigint, removed_spans {_SPANS_TYPE}"
_PREFIX_HASH_SCHEMA = "head bigint, place bigint, doc bigint"
_SUFFIX_SCHEMA = (
    "head bigint, lanes int, place bigint, doc bigint, suffix binary, before binary, "
    "lead int, positions array<bigint>"
)
_MATCH_SCHEMA = (
    "head bigint, place bigint, doc bigint, positions array<bigint>, "
    "first bigint, last bigint, window bigint"
)


def find_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return (doc_id, text, removed_words, removed_spans) per row, with `text` deduplicated.

    A word is removed if it is part of a sequence of `min_words` words that also occurs in a
    document with a smaller id. Words are compared exactly, ignoring the whitespace between them;
    repeats within one document are kept. Spans are zero-based, end-exclusive word ranges. Null,
    empty and short texts are returned unchanged, and long texts are never truncated. Null ids sort
    last, and ties on id are broken by text hash; rows with the same id and text are treated as one
    document and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    deduped_df = _with_repeats_removed(docs.select("doc_id", "text"), min_words)
    return deduped_df.select("row.doc_id", "cut.*")


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove duplicate passages and drop any documents that become empty as a result.

    `n_chars`, if present, is recomputed for modified texts. All other columns pass through.
    """
    is_modified = col("cut.removed_words") > 0
    row = col("row").withField("text", col("cut.text"))
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    deduped_df = _with_repeats_removed(docs, min_words).where(
        ~is_modified | (col("cut.text") != "")
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def _document_key() -> Column:
    return xxhash64("doc_id", "text").alias("doc")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it ends instead of at the next garbage collection.

    Several consecutive queries shuffle the texts, and all of their results are materialised.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _with_repeats_removed(docs: DataFrame, min_words: int) -> DataFrame:
    spark = docs.sparkSession
    with Workspace(spark) as staging, _eager_shuffle_cleanup(spark):
        spans_df = Workspace(spark).save(_find_repeated_spans(docs, min_words, staging))
    keyed_df = docs.select(
        _document_sort_key(), _document_key(), struct("*").alias("row")
    )
    has_spans = isnotnull("spans")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    deduped = chunked_udf(_cut_spans, _DEDUP_RESULT_SCHEMA).asNondeterministic()(
        sanitise_text(when(has_spans, col("row.text"))), "spans.start", "spans.end"
    )
    unchanged = struct(col("row.text"), lit(0), array()).cast(
        f"struct<{_DEDUP_RESULT_SCHEMA}>"
    )
    # A shuffle hash join that builds on the narrow side avoids sorting the texts.
    return lookup_join(
        keyed_df, spans_df.hint("shuffle_hash"), ["place", "doc"]
    ).select("row", when(has_spans, deduped).otherwise(unchanged).alias("cut"))


def _document_sort_key() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("place")


def _find_repeated_spans(
    docs: DataFrame, min_words: int, staging: Workspace
) -> DataFrame:
    """Return sorted, possibly overlapping word `spans` per document with duplicate passages."""
    texts = docs.select(
        _document_sort_key(), _document_key(), sanitise_text().alias("text")
    )

    def map_chunks(func):
        return lambda batches: (
            func(chunk, min_words) for chunk in text_chunks(batches)
        )

    prefixes_df = staging.save(
        texts.mapInArrow(map_chunks(_extract_prefix_hashes), _PREFIX_HASH_SCHEMA)
    )
    shared_prefixes_df = (
        prefixes_df.groupBy("head")
        .count()
        .where(col("count") > 1)
        .select(
            "head", ceil(col("count") / DOCUMENTS_PER_SALT).cast("int").alias("lanes")
        )
    )
    candidates_df = staging.save(
        lookup_join(prefixes_df, shared_prefixes_df, ["head"], "inner")
        .groupBy("place", "doc")
        .agg(collect_set(struct("head", "lanes")).alias("wanted"))
    )
    matches_df = staging.save(
        texts.dropDuplicates(["place", "doc"])
        .join(candidates_df, ["place", "doc"])
        .mapInArrow(map_chunks(_extract_suffixes), _SUFFIX_SCHEMA)
        .repartition("head", pmod("doc", "lanes"))
        .sortWithinPartitions("head", "suffix", "place", "doc")
        .withColumn("text", concat("before", "suffix"))
        .drop("before", "suffix")
        .mapInArrow(map_chunks(_compare_adjacent_suffixes), _MATCH_SCHEMA)
    )

    doc_key = struct("place", "doc")
    unresolved_df = matches_df.where(isnotnull("window"))
    earliest_df = (
        unresolved_df.groupBy("head", "window")
        .agg(F.min(doc_key).alias("earliest"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    duplicates_df = lookup_join(
        unresolved_df, earliest_df, ["head", "window"], "inner"
    ).where(doc_key > col("earliest"))
    span = struct(
        (col("position") + col("first")).alias("start"),
        (col("position") + col("last") + min_words).alias("end"),
    )
    return (
        matches_df.where(isnull("window"))
        .unionByName(duplicates_df.select(matches_df.columns))
        .withColumn("position", explode("positions"))
        .groupBy("place", "doc")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )


class _RollingHash:
    """Polynomial rolling hash that hashes any word range of a chunk in constant time."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, words: Words):
        vocabulary = words.vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.ids]
        powers = np.full(len(words), self.BASE, np.uint64).cumprod()
        self._undo = np.full(len(words), pow(self.BASE, -1, 2**64), np.uint64).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (hashes * powers).cumsum()]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((self._sums[ends] - self._sums[starts]) * self._undo[starts]).view(
            np.int64
        )


def _select_minimisers(
    words: Words, hasher: _RollingHash, min_words: int
) -> pd.DataFrame:
    """Return each minimiser's first `word`, prefix hash `head`, and windows' range `start:end`."""
    prefix_length = max(min_words // 3, 1)
    positions = np.arange(max(len(words) - prefix_length + 1, 0))
    prefix_hashes = hasher.of(positions, positions + prefix_length)
    minima = prefix_hashes >> 32 << 32 | positions
    width = 1
    num_candidates = min_words - prefix_length + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    windows = words.window_starts(min_words)
    minimisers = minima[windows] & 0xFFFFFFFF
    runs = run_offsets(minimisers)
    idx = minimisers[runs[:-1]]
    start = windows[runs[:-1]]
    end = windows[runs[1:] - 1] + min_words
    return pd.DataFrame(
        {
            "text": words.text_of[idx],
            "word": idx,
            "head": prefix_hashes[idx],
            "start": start,
            "end": end,
        }
    )


def _extract_prefix_hashes(chunk: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = Words.between_spaces(chunk["text"])
    minimisers = _select_minimisers(
        words, _RollingHash(words), min_words
    ).drop_duplicates(["text", "head"])
    doc_keys = chunk.select(["place", "doc"]).take(minimisers["text"].to_numpy())
    return doc_keys.add_column(0, "head", pa.array(minimisers["head"]))


def _extract_suffixes(chunk: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Extract suffixes with shared prefixes, plus the left and right context their windows cover.

    A context that repeats within a document produces one row listing all its `positions`.
    """
    words = Words.between_spaces(chunk["text"])
    hasher = _RollingHash(words)
    spaced_words = words.spaced()
    candidates = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten()).to_pandas()
    minimisers = _select_minimisers(words, hasher, min_words).merge(
        candidates.drop_duplicates(), on="head"
    )
    minimisers["context"] = hasher.of(
        minimisers["start"].to_numpy(), minimisers["end"].to_numpy()
    )
    group_ids = (
        minimisers.groupby(["text", "context"], sort=False).ngroup().to_numpy(np.int64)
    )
    positions = (
        minimisers["start"].to_numpy() - words.offsets[minimisers["text"].to_numpy()]
    )
    contexts = minimisers.drop_duplicates(["text", "context"])
    text_idx, word_idx, start, end = (
        contexts[["text", "word", "start", "end"]].to_numpy().T
    )

    def join_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        tokens = spaced_words.to_binary().take(concat_ranges(starts, ends - starts))
        token_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ends - starts), tokens
        )
        return pc.binary_join(token_lists, pa.scalar(b"", tokens.type)).cast(
            pa.binary()
        )

    return pa.record_batch(
        {
            "head": contexts["head"].to_numpy(),
            "lanes": contexts["lanes"].to_numpy(),
            "place": chunk["place"].take(text_idx),
            "doc": chunk["doc"].take(text_idx),
            "suffix": join_words(word_idx, end),
            "before": join_words(start, word_idx),
            "lead": (word_idx - start).astype(np.int32),
            "positions": Lists.grouped(positions, group_ids, len(contexts)).to_arrow(),
        }
    )


def _common_extension_lengths(
    ids: np.ndarray, starts: np.ndarray, limits: np.ndarray, step: int
) -> np.ndarray:
    """Count the consecutive words each row shares with the next, from `starts` along `step`."""
    limits = np.minimum(limits[:-1], limits[1:])
    lengths = np.zeros(len(limits), np.int64)
    pairs = np.flatnonzero(limits)
    offset = 0
    while len(pairs):
        pairs = pairs[ids[starts[pairs] + offset] == ids[starts[pairs + 1] + offset]]
        lengths[pairs] += 1
        pairs = pairs[lengths[pairs] < limits[pairs]]
        offset = offset + step
    return lengths


def _compare_adjacent_suffixes(chunk: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return runs `first..last` of duplicate windows, plus the hashes of unresolved windows."""
    words = Words.between_spaces(chunk["text"])
    prefixes = chunk["head"].to_numpy()
    left_lengths = chunk["lead"].to_numpy()
    doc_rank = (
        chunk.select(["place", "doc"])
        .to_pandas()
        .groupby(["place", "doc"])
        .ngroup()
        .to_numpy()
    )
    anchors = words.offsets[:-1] + left_lengths
    right = np.pad(
        _common_extension_lengths(words.ids, anchors, words.counts - left_lengths, 1), 1
    )
    left = np.pad(
        _common_extension_lengths(words.ids, anchors - 1, left_lengths, -1), 1
    )

    starts = words.window_starts(min_words)
    row = parent_indices(words.counts - min_words + 1)
    anchor_offset = anchors[row] - starts
    is_duplicate = np.zeros(len(starts), bool)
    for side, neighbour_rank in enumerate(
        (np.roll(doc_rank, 1), np.roll(doc_rank, -1))
    ):
        is_match = (left[row + side] >= anchor_offset) & (
            right[row + side] >= min_words - anchor_offset
        )
        is_duplicate |= is_match & (neighbour_rank < doc_rank)[row]

    unmatched = np.flatnonzero(~is_duplicate)
    hashes = _RollingHash(words).of(starts[unmatched], starts[unmatched] + min_words)
    is_first = (
        pd.Series(doc_rank[row[unmatched]])
        .groupby(hashes, sort=False)
        .transform("min")
        .to_numpy()
    )
    is_first = is_first == doc_rank[row[unmatched]]
    is_duplicate[unmatched[~is_first]] = True
    may_span_chunks = (
        (chunk["lanes"].to_numpy() > 1)
        | (prefixes == prefixes[0])
        | (prefixes == prefixes[-1])
    )
    is_unresolved = is_first & may_span_chunks[row[unmatched]]

    duplicates = np.flatnonzero(is_duplicate)
    runs = run_offsets(row[duplicates], duplicates - np.arange(len(duplicates)))
    first = np.r_[duplicates[runs[:-1]], unmatched[is_unresolved]]
    last = np.r_[duplicates[runs[1:] - 1], unmatched[is_unresolved]]
    window_hashes = pa.concat_arrays(
        [pa.nulls(len(runs) - 1, pa.int64()), pa.array(hashes[is_unresolved])]
    )
    offset = starts - words.offsets[row]
    return (
        chunk.select(["head", "place", "doc", "positions"])
        .take(row[first])
        .append_column("first", pa.array(offset[first]))
        .append_column("last", pa.array(offset[last]))
        .append_column("window", window_hashes)
    )


def _cut_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace (leading whitespace if it ends the text)."""
    words, results = Words.between_spaces(texts), []
    data = words.texts.values.data
    byte_offsets = words.texts.offsets
    spans = zip(Lists.from_arrow(starts), Lists.from_arrow(ends), strict=True)
    for text_idx, (span_starts, span_ends) in enumerate(spans):
        merged, segments, cursor = (
            list(_merge_spans(span_starts.tolist(), span_ends.tolist())),
            [],
            byte_offsets[text_idx],
        )
        first_word = words.offsets[text_idx]
        for start, end in merged:
            if end < words.counts[text_idx]:
                segments.append(data[cursor : words.starts[first_word + start]])
                cursor = words.starts[first_word + end]
            else:
                segments.append(
                    data[cursor : words.ends[first_word + start - 1] if start else 0]
                )
                cursor = byte_offsets[text_idx + 1]
        segments.append(data[cursor : byte_offsets[text_idx + 1]])
        results.append(
            (b"".join(segments), sum(end - start for start, end in merged), merged)
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "removed_spans": pa.list_(span_type),
    }
    return pa.array(results, pa.struct(fields))


def _merge_spans(starts: list[int], ends: list[int]) -> Iterator[tuple[int, int]]:
    """Merge sorted spans that overlap or are adjacent."""
    if not starts:
        return
    merged_start, merged_end = starts[0], ends[0]
    for start, end in zip(starts, ends, strict=True):
        if start > merged_end:
            yield merged_start, merged_end
            merged_start = start
        merged_end = max(merged_end, end)
    yield merged_start, merged_end
