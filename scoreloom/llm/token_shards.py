"""Read and write a corpus as a single token id stream in grammar-compressed shards.

A dataset consists of two Parquet tables, so executors can write to any storage backend and Spark's
commit protocol handles retries. `shards` has one row per few megabytes of text, holding the
document ids and lengths and the Re-Pair grammar as four binary fields. `index` holds each shard's
offset in the stream and is written last.
"""

from collections.abc import Iterator
from dataclasses import fields
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from scoreloom.llm.arrays import Lists, lengths_to_offsets
from scoreloom.llm.re_pair import Grammar
from scoreloom.llm.texts import text_chunks, sanitise_text
from scoreloom.llm.word_encoder import worker_encoder
from scoreloom.operators.ranking import with_preceding_weight
from scoreloom.sources.filesystem import escape_glob
from scoreloom.sources.workspace import save_table

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "part bigint, shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_FIELDS)
)


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_file: str, eos_id: int
) -> None:
    """Tokenise each `text` in full, append `eos_id`, and write ids in ascending `doc_id` order.

    A null or empty text produces only the EOS token. Null ids sort last, ties on id are broken by
    text hash, and duplicate rows are kept. Other columns are ignored. Empty input produces a
    dataset with no shards. Raises an error if the dataset already exists.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        partition_id = TaskContext.get().partitionId()
        for shard_id, chunk in enumerate(text_chunks(batches)):
            encoded = encoder.encode(chunk["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
            shard = {
                "part": [partition_id],
                "shard": [shard_id],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "doc_lengths": [encoded.lengths + 1],
            }
            grammar = Grammar.compress(ids).to_fields()
            yield pa.record_batch(
                shard | {name: [grammar[name]] for name in _GRAMMAR_FIELDS}
            )

    sort_keys = [asc_nulls_last("doc_id"), col("digest")]
    shards_df = save_table(
        docs.select(
            col("doc_id").cast("bigint"), "text", xxhash64("text").alias("digest")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitise_text().alias("text"))
        .mapInArrow(encode_shards, _SHARD_SCHEMA),
        f"{path}/shards",
    )
    sizes_df = shards_df.select("part", "shard", "n_tokens")
    offsets_df = with_preceding_weight(
        sizes_df, [], [col("part")], col("shard"), col("n_tokens")
    )
    index_df = offsets_df.select(*sizes_df.columns, col("weight_before").alias("start"))
    index_df.write.parquet(f"{path}/index")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document, with `ids` as little-endian int32."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            lengths = shard["doc_lengths"].values.to_numpy()
            ids = Lists(grammar.expand(), lengths_to_offsets(lengths))
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["start"].as_py() + ids.offsets[:-1],
                    "n_tokens": lengths,
                    "ids": ids.to_binary().cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    shards_df, index_df = _read_shard_tables(spark, path)
    return shards_df.join(index_df, ["part", "shard"]).mapInArrow(
        decode_documents, schema
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the token range `start:end` as (start, ids) slices, decoding only that range."""

    def decode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            shard_start = shard["start"].as_py()
            ids = grammar.expand(start - shard_start, end - shard_start)
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
            )

    shards_df, index_df = _read_shard_tables(spark, path)
    index_df = index_df.filter(
        (col("start") < end) & (col("start") + col("n_tokens") > start)
    )
    first_partition, last_partition = index_df.agg(F.min("part"), F.max("part")).first()
    shards_df = shards_df.filter(col("part").between(first_partition, last_partition))
    return shards_df.join(index_df, ["part", "shard"]).mapInArrow(
        decode_slices, "start bigint, ids binary"
    )


def _read_shard_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    shards_df, index_df = (
        spark.read.parquet(escape_glob(f"{path}/{name}"))
        for name in ("shards", "index")
    )
    return shards_df.drop("n_tokens"), index_df


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            grammar_fields = {name: shard[name].as_py() for name in _GRAMMAR_FIELDS}
            yield shard, Grammar.from_fields(**grammar_fields)
