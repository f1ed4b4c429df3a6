"""Near-duplicate document detection using SimHash fingerprints.

Fingerprints are deduplicated first, so any number of exact duplicates costs a single row. The
distinct fingerprints are linked by an exact Hamming search and grouped into connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from scoreloom.llm.arrays import parent_indices, concat_ranges
from scoreloom.llm.pigeonhole import find_hamming_edges
from scoreloom.llm.texts import Words, chunked_udf, sanitise_text
from scoreloom.operators.components import connected_components
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.workspace import Workspace

HASH_SEED = 42


def simhash(text: str | Column = "text", shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Only A to Z are lower-cased. A text with fewer than `shingle_words` words is a single shingle;
    a text that is null or has no words hashes to zero.
    """

    def simhash_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.between_spaces(texts)
        spaced_words = words.spaced()
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
        first_words = concat_ranges(words.offsets[:-1], n_shingles)
        text_indices = parent_indices(n_shingles)
        starts = spaced_words.offsets[first_words]
        ends = spaced_words.offsets[first_words + widths[text_indices]] - 1
        data = spaced_words.values.tobytes().lower()
        spans = zip(starts.data, ends.data, strict=True)
        hashes = np.fromiter(
            (xxh64_intdigest(data[a:b], HASH_SEED) for a, b in spans), "<u8"
        )

        byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        bit_counts = []
        for byte in hashes.view(np.uint8).reshape(-1, 8).T:
            byte_counts = np.bincount(
                text_indices << 8 | byte, minlength=len(texts) << 8
            )
            bit_counts.append(byte_counts.reshape(-1, 256) @ byte_to_bits)
        majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
        return pa.array(
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )

    return chunked_udf(simhash_fingerprints, "bigint")(sanitise_text(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row, given `doc_id` and `text` columns.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and each
    component is identified by its smallest id. Texts are not truncated; null and empty texts are
    duplicates of each other. Duplicate rows are preserved. Rows with a null id are linked normally,
    and `component_id` is null only if all ids in the component are null. Other columns are ignored,
    and empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as staging:
        assignments = _assign_components(docs, shingle_words, max_distance, staging)
        groups = assignments.selectExpr(
            "doc_id", "fingerprint", "first.doc_id AS component_id"
        )
        return Workspace(docs.sparkSession).save(groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each component, with its columns unchanged.

    Ties on id are broken by a hash of the text. If rows share both id and hash, an arbitrary one
    is kept.
    """
    is_canonical = col("first") == _dedup_sort_key()
    with Workspace(docs.sparkSession) as staging:
        duplicate_keys = Workspace(docs.sparkSession).save(
            _assign_components(docs, shingle_words, max_distance, staging)
            .groupBy("doc_id", "digest")
            .agg(bool_or(is_canonical).alias("stays"), count("*").alias("rows"))
            .filter(~col("stays") | (col("rows") > 1))
            .drop("rows")
        )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("digest"), struct("*").alias("row")
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
    join_keys = ["doc_id", "digest"]
    duplicate_keys = duplicate_keys.hint("shuffle_hash")
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys, join_keys, "left_anti", nulls_match=True
    )
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        tied_docs = lookup_join(
            keyed_docs, tied_keys, join_keys, "left_semi", nulls_match=True
        )
        deduplicated = deduplicated.unionByName(tied_docs.dropDuplicates(join_keys))
    return deduplicated.select("row.*")


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, staging: Workspace
) -> DataFrame:
    """Return each row's id, text digest, fingerprint and its component's canonical key, `first`."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = staging.save(
        docs.select("doc_id", xxhash64("text").alias("digest"), fingerprint)
    )
    distinct = staging.save(
        fingerprints.groupBy("fingerprint").agg(F.min(_dedup_sort_key()).alias("first"))
    )
    edges = find_hamming_edges(distinct.select("fingerprint"), max_distance, staging)
    components = connected_components(edges, staging).toDF("fingerprint", "component")
    labelled = distinct.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    canonical_lookup = lookup_join(
        labelled.drop("first"), canonical_keys, ["component"]
    ).drop("component")
    return lookup_join(fingerprints, canonical_lookup, ["fingerprint"])
