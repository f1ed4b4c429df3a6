"""Byte-level BPE encoding with a precomputed lexicon of the corpus's frequent words.

A single pass counts the words in the corpus. The most frequent are encoded once and compiled, with
their token ids, into a minimal transducer that executors memory-map. Encoding looks words up in the
transducer and falls back to BPE merges on a miss, so the token ids never depend on the lexicon.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from scoreloom.llm.arrays import Lists
from scoreloom.llm.byte_bpe import SHORT_WORD_BYTES, ByteBpe
from scoreloom.llm.texts import (
    chunked_udf,
    to_struct_array,
    text_chunks,
    utf8_bytes,
    sanitise_text,
)
from scoreloom.llm.transducer import Transducer
from scoreloom.sources.filesystem import ScratchFolder
from scoreloom.sources.workspace import Workspace, shared_folder

ROUND_TRIP_SCHEMA = (
    "n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids array<int>"
)


@dataclass(frozen=True)
class BpeCodec:
    """Column functions that encode and decode, bound to the session that compiled the lexicon.

    Each maps one column to another, so other columns, duplicate rows and empty tables need no
    special handling. Null texts and id lists are treated as empty, and texts are never truncated.
    """

    rules: ByteBpe
    lexicon_file: str

    def encode(self, text_col: str | Column = "text") -> Column:
        """Encode text as token ids. Special tokens in the text are recognised; none are added."""
        tokenizer = self.rules
        lexicon_file = self.lexicon_file

        def bpe_encode(texts: pa.Array) -> pa.Array:
            lexicon = Transducer.memory_map(SparkFiles.get(lexicon_file))
            return encode_texts(texts, tokenizer, lexicon).to_arrow()

        return chunked_udf(bpe_encode, "array<int>")(sanitise_text(text_col))

    def decode(self, ids_col: str | Column) -> Column:
        """Decode token ids to text, including special tokens."""
        return chunked_udf(self.rules.decode, "string")(ids_col)

    def round_trip(self, text_col: str | Column = "text") -> Column:
        """Return the token ids, their count, and SHA-256 digests of the ids and the decoded text.

        Ids are hashed as little-endian 32-bit integers and texts as UTF-8, so that an audit can
        compare corpora without transferring them.
        """
        tokenizer = self.rules

        def bpe_digests(ids: pa.Array) -> pa.Array:
            id_lists = Lists.from_arrow(ids)
            decoded = utf8_bytes(tokenizer.decode(ids))
            return to_struct_array(
                n_tokens=id_lists.lengths,
                ids_sha256=[
                    sha256(token_ids.astype("<u4")).hexdigest()
                    for token_ids in id_lists
                ],
                decoded_sha256=[
                    sha256(text_bytes).hexdigest() for text_bytes in decoded
                ],
                ids=ids,
            )

        return chunked_udf(bpe_digests, ROUND_TRIP_SCHEMA)(self.encode(text_col))


def compile_codec(
    docs_df: DataFrame,
    tokenizer_file: str,
    text_col: str | Column = "text",
    lexicon_words: int = 2**17,
) -> BpeCodec:
    """Build a codec whose lexicon holds up to `lexicon_words` of the corpus's most frequent words.

    Only those words are collected to the driver; words tied on frequency are all kept or all
    dropped. The lexicon is written to the shared folder so replacement executors can fetch it.
    """
    spark = docs_df.sparkSession
    tokenizer = ByteBpe(tokenizer_file)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, _ = tokenizer.split(chunk["text"])
            frequencies = np.bincount(words.indices.to_numpy())
            yield pa.record_batch(
                {"word": words.dictionary.cast(pa.binary()), "uses": frequencies}
            )

    with Workspace(spark) as workspace:
        counts_df = workspace.save(
            docs_df.select(sanitise_text(text_col).alias("text"))
            .mapInArrow(count_words, "word binary, uses bigint")
            .filter(length("word") <= SHORT_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("uses").alias("uses"))
            .filter(col("uses") > 1)
        )
        frequent_words = counts_df.filter(
            col("uses") > _frequency_cutoff(counts_df, lexicon_words)
        ).toArrow()
    lexicon = compile_lexicon(frequent_words["word"].combine_chunks(), tokenizer)
    folder = ScratchFolder(spark, shared_folder(spark))
    file_name = f"lexicon-{uuid.uuid4().hex}.fst"
    folder.create_file(file_name, lexicon.to_bytes())
    spark.sparkContext.addFile(folder.child(file_name))
    return BpeCodec(tokenizer, file_name)


def _frequency_cutoff(counts_df: DataFrame, capacity: int) -> int:
    """Return the highest frequency among words that do not fit in `capacity`, or 0 if all fit.

    Uses a histogram because a sort and limit would send every task's top words to a single task.
    """
    for frequency, n_words in (
        counts_df.groupBy("uses").count().orderBy(desc("uses")).take(capacity + 1)
    ):
        if (capacity := capacity - n_words) < 0:
            return frequency
    return 0


def compile_lexicon(words: pa.Array, tokenizer: ByteBpe) -> Transducer:
    """Compile a transducer that maps the given words and the special tokens to token ids."""
    ids = (tuple(word_ids.tolist()) for word_ids in tokenizer.merge(utf8_bytes(words)))
    special_tokens = {
        token: (token_id,) for token, token_id in tokenizer.special.items()
    }
    return Transducer.compile(
        dict(zip(words.to_pylist(), ids, strict=True)) | special_tokens
    )


def encode_texts(texts: pa.Array, tokenizer: ByteBpe, lexicon: Transducer) -> Lists:
    """Encode a chunk of texts, resolving each distinct word once by lookup or by BPE merges."""
    words, text_offsets = tokenizer.split(texts)
    distinct_words = utf8_bytes(words.dictionary)
    in_lexicon, lexicon_ids = lexicon.translate(distinct_words)
    miss_indices = np.flatnonzero(~in_lexicon)
    encoding_indices = np.arange(len(distinct_words))
    encoding_indices[miss_indices] = len(distinct_words) + np.arange(len(miss_indices))
    encodings = lexicon_ids + tokenizer.merge(distinct_words.take(miss_indices))
    return encodings.take(encoding_indices[words.indices.to_numpy()]).joined(
        text_offsets
    )
