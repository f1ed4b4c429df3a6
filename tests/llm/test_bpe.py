import random
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from scoreloom.llm.bpe import compile_codec, compile_lexicon, encode_texts
from scoreloom.llm.byte_bpe import ByteBpe
from scoreloom.llm.jobs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    tokenizer_file,
)
from scoreloom.llm.texts import utf8_bytes
from scoreloom.llm.transducer import Transducer
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    by_id,
    write_data_folder,
    documents,
    generate_prose,
)

TOKENIZER_PATH = tokenizer_file(BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
RULES = ByteBpe(TOKENIZER_PATH)
LEXICON = compile_lexicon(pa.array([b" the", b"'s", b" ", b"ll", "é".encode()]), RULES)
EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    " ",
    "\n",
    "\xa0",
    "é",
    "7",
    "!",
    "the",
    "<|endoftext|>",
]


def encode_with_reference(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_for_arbitrary_texts(texts):
    ids = encode_texts(pa.array(texts), RULES, LEXICON).to_arrow()
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]
    assert RULES.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("cut", range(1, len("<|endoftext|>")))
def test_special_token_does_not_span_texts(cut):
    texts = ["a " + "<|endoftext|>"[:cut], "", "<|endoftext|>"[cut:] + " b"]
    ids = encode_texts(pa.array(texts), RULES, LEXICON).to_arrow()
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]


@pytest.mark.parametrize(
    "signs", ["中文字のはをンー", "กขคงจ", "abejqxzAQ", "019", "=-*─█", " \n\xa0"]
)
def test_splitting_long_words_preserves_token_ids(signs):
    rng = random.Random(signs)
    texts = ["".join(rng.choices(signs, k=length)) for length in range(150)]
    ids = encode_texts(pa.array(texts), RULES, LEXICON).to_arrow()
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]


def test_decoding_truncated_and_unknown_ids_matches_reference():
    ids = [encode_with_reference("中文👩")[:-1], [158, 60_000, 50256, 224], []]
    expected = [LIBRARY.decode(sequence, skip_special_tokens=False) for sequence in ids]
    assert RULES.decode(pa.array([*ids, None])).to_pylist() == [*expected, ""]


def test_transducer_shares_suffixes_and_supports_memory_mapping(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"": (), b"ing": (8,), b"ed": (9,)}
    lexicon = {
        a + b: (stem_id, *suffix_ids)
        for a, stem_id in stems.items()
        for b, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.memory_map(str(tmp_path / "lexicon"))
    assert len(transducer.arcs) == len("wtj" + "alk" + "ump" + "ing" + "ed") + 2

    accepted, ids = transducer.translate(
        utf8_bytes(pa.array([*lexicon, b"wal", b"walkings", b"x"]))
    )
    assert accepted.tolist() == [True] * 9 + [False] * 3
    assert [tuple(sequence) for sequence in ids] == [*lexicon.values(), (), (), ()]


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_edge_case_and_long_texts_round_trip_for_any_lexicon_size(spark, lexicon_words):
    long_texts = [
        generate_prose(random.Random(1), 30_000),
        "a" * 20_001,
        "abcdefg中" * 3000,
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, *long_texts, "one"]).withColumn(
        "ids", lit("clash")
    )
    codec = compile_codec(docs, TOKENIZER_PATH, lexicon_words=lexicon_words)
    rows = (
        docs.withColumn("ids", codec.encode())
        .withColumn("back", codec.decode("ids"))
        .collect()
    )
    assert [row.ids for row in rows] == [
        encode_with_reference(row.text) for row in rows
    ]
    assert [row.back for row in rows] == [row.text or "" for row in rows]


def test_bpe_round_trip_digests_match_reference(spark, sample_dir):
    docs = by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    for doc, row in zip(docs, by_id(bpe_round_trip(spark, sample_dir)), strict=True):
        ids = encode_with_reference(doc.text)
        payloads = [struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()]
        assert tuple(row) == (
            doc.doc_id,
            len(ids),
            *(sha256(p).hexdigest() for p in payloads),
        )


def test_bpe_round_trip_handles_empty_input(spark, tmp_path):
    assert bpe_round_trip(
        spark, write_data_folder(tmp_path, documents=documents(spark, []))
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_file(WORD_TOKENIZER))
