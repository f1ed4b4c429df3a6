import random

import pytest
from pyspark.sql.functions import lit

from scoreloom.llm.jobs import repeated_passages
from scoreloom.llm.suffix_dedup import find_repeated_passages, remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_prose,
    split_words,
)
from tests.settings import session_settings

SMALL_TASKS_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def assert_equals_brute_force(rows: list, texts: list, width: int) -> None:
    seen = set()
    for row, text in zip(rows, texts, strict=True):
        words = split_words(text)
        ngrams = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed = {
            pos + i
            for pos, gram in enumerate(ngrams)
            if gram in seen
            for i in range(width)
        }
        seen.update(ngrams)
        assert {pos for span in row.removed_spans for pos in range(*span)} == removed
        assert row.removed_words == len(removed)
        assert split_words(row.text) == [
            w for pos, w in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == text


@pytest.mark.parametrize("width", [1, 7, 12])
def test_handles_hot_prefixes_from_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    with session_settings(spark, SMALL_TASKS_CONF):
        rows = by_id(find_repeated_passages(documents(spark, texts), width))
    assert_equals_brute_force(rows, texts, width)


def test_detects_threshold_length_passages_in_long_and_periodic_texts(spark):
    rng = random.Random(10)
    prose = generate_prose(rng, 60_000)
    suffix = prose.split()[-80:]
    texts = [
        prose,
        "\n".join(suffix[:49]),
        "x " + "\t ".join(suffix[30:]) + " y",
        prose + " z",
    ]
    texts += ["la " * 5000, "end " + "la " * 300, "la di " * 100, " ".join(suffix * 3)]
    assert_equals_brute_force(
        by_id(find_repeated_passages(documents(spark, texts))), texts, 50
    )


def test_job_matches_brute_force(spark, sample_dir):
    texts = [
        doc.text for doc in by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ]
    assert_equals_brute_force(by_id(repeated_passages(spark, sample_dir)), texts, 50)


def test_removal_preserves_schema_and_drops_only_emptied_documents(spark):
    texts = ["a b c", "a b c", " a b c\n", "x\na b c  y a b c ", None, "", "a b c d"]
    docs = documents(spark, texts, ids=[1, 1, 2, 3, 4, 5, None])
    docs = docs.withColumns(
        {name: lit("clash") for name in ("row", "cut", "spans", "doc")}
    )
    deduped_df = remove_repeated_passages(docs, min_words=3)
    assert deduped_df.dtypes == docs.dtypes
    assert [
        (row.doc_id, row.text, row.n_chars, row.cut) for row in by_id(deduped_df)
    ] == [
        (1, "a b c", 5, "clash"),
        (1, "a b c", 5, "clash"),
        (3, "x\ny", 3, "clash"),
        (4, None, None, "clash"),
        (5, "", 0, "clash"),
        (None, "d", 1, "clash"),
    ]


def test_handles_empty_input(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()
