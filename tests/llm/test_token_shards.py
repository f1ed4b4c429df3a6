import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from scoreloom.llm import word_encoder
from scoreloom.llm.jobs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    token_dataset,
    tokenizer_file,
)
from scoreloom.llm.re_pair import MIN_PAIR_FREQUENCY, Grammar
from scoreloom.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from scoreloom.llm.word_encoder import WordEncoder
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    by_id,
    write_data_folder,
    documents,
    generate_prose,
)
from tests.settings import session_settings

TOKENIZER_PATH = tokenizer_file(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
MANY_SHARDS_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def expected_token_bytes(text: str | None) -> bytes:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    ).tobytes()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 7, 7, 2**32 - 1])), st.integers(1, 30), st.data())
def test_grammar_round_trips_any_token_range(phrase, repeats, data):
    ids = phrase * repeats
    grammar = Grammar.from_fields(
        **Grammar.compress(np.array(ids, np.uint32)).to_fields()
    )
    start, end = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, end).tolist() == ids[start:end]


def test_compression_replaces_frequent_pairs_and_stores_repeats_compactly():
    phrase = np.random.default_rng(3).integers(50, size=2000)
    grammar = Grammar.compress(np.tile(phrase, 50))
    assert (
        max(Counter(pairwise(grammar.sequence.tolist())).values())
        < 2 * MIN_PAIR_FREQUENCY
    )
    assert len(grammar.rules) + len(grammar.sequence) < 1.1 * len(phrase)
    assert len(Grammar.compress(np.zeros(2**16, np.uint32)).rules) <= 16


def test_long_repeat_produces_shallow_grammar():
    grammar = Grammar.compress(np.tile(np.arange(5000), 5))
    depths = [0] * len(grammar.alphabet)
    for left, right in grammar.rules:
        depths.append(max(depths[left], depths[right]) + 1)
    assert len(grammar.sequence) == 5 and max(depths) < 40


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_word_encoder_matches_full_text_tokenization(name):
    rng = random.Random(12)
    spec = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    symbols = [
        *map(chr, range(0x100)),
        *" 'sJΣ" * 20,
        "\N{COMBINING CARON}",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(symbols, k=30)) for _ in range(3000)
    ] + EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)
    encoded = WordEncoder(spec).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def test_token_ids_are_independent_of_cache_state(monkeypatch):
    monkeypatch.setattr(word_encoder, "REMEMBERED_PIECES", 64)
    rng = random.Random(16)
    encoder = WordEncoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    for text in (generate_prose(rng, rng.choice([0, 5, 40, 300])) for _ in range(60)):
        expected = REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).values.tolist() == expected


def test_edge_case_rows_round_trip_in_id_order_and_by_token_range(spark, tmp_path):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 40_000),
        *(generate_prose(rng, 30) for _ in range(40)),
    ]
    ids = rng.sample(range(-(2**61), 2**61), len(texts))
    docs = documents(spark, [*texts, "twice", "twice", "last"], ids=[*ids, 5, 5, None])
    with session_settings(spark, MANY_SHARDS_CONF):
        write_token_shards(
            docs.withColumn("digest", lit("clash")), str(tmp_path), TOKENIZER_PATH, 1
        )

    stream = b""
    rows = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    for row, doc in zip(rows, by_id(docs), strict=True):
        token_bytes = expected_token_bytes(doc.text)
        assert tuple(row) == (
            doc.doc_id,
            len(stream) // 4,
            len(token_bytes) // 4,
            token_bytes,
        )
        stream += token_bytes
    for start, end in [(0, 1), (77, 60_000), (10**9, 10**9 + 5)]:
        chunks = by_id(read_token_range(spark, str(tmp_path), start, end))
        assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * end]


def test_job_matches_reference_tokenizer(spark, sample_dir):
    docs = by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    offset = 0
    for doc, row in zip(docs, by_id(token_dataset(spark, sample_dir)), strict=True):
        token_bytes = expected_token_bytes(doc.text)
        assert tuple(row) == (
            doc.doc_id,
            offset,
            len(token_bytes) // 4,
            crc32(token_bytes),
        )
        offset += len(token_bytes) // 4


def test_handles_empty_input(spark, tmp_path):
    assert token_dataset(
        spark, write_data_folder(tmp_path, documents=documents(spark, []))
    ).isEmpty()
