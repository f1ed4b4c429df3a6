import random
from hashlib import sha256

from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run_pipeline
from tests.llm.made_up import (
    by_id,
    write_data_folder,
    documents,
    generate_prose,
    split_words,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = [generate_prose(rng, 200) for _ in range(39)] + [
        generate_prose(rng, 20_000)
    ]
    unique_text = generate_prose(rng, 150)
    duplicate_span = " ".join(clean_texts[0].split()[:70])
    # Synthetic text, deliberately corrupted for the test.
    corrupted_text = generate_prose(rng, 200).upper().replace(" ", "$$$ ")
    texts = [
        *clean_texts,
        f"{unique_text} {duplicate_span}",
        clean_texts[1],
        clean_texts[-1] + " more",
        corrupted_text,
        None,
        "",
    ]
    docs = documents(spark, texts, langs=["en"] * 45 + [None], sources=["a", None] * 23)
    docs = docs.union(docs.filter("doc_id = 3")).withColumn("kept", lit("clash"))
    encoded = run_pipeline(
        spark, write_data_folder(tmp_path, documents=docs), f"{tmp_path}/out"
    )

    tables = [spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in STAGES[:-1]]
    assert all(table.dtypes == docs.dtypes for table in tables)
    filtered, deduplicated, span_deduplicated, mixed = map(by_id, tables)
    assert [row.doc_id for row in filtered] == sorted([*range(43), 3])
    assert [row.doc_id for row in deduplicated] == list(range(41))
    assert [row.text for row in span_deduplicated] == [*clean_texts, unique_text]
    assert set(mixed) <= set(span_deduplicated)
    assert sum(len(split_words(r.text)) for r in mixed) > sum(
        len(split_words(r.text)) for r in span_deduplicated
    )
    digests = [(row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed]
    assert [(row.doc_id, row.decoded_sha256) for row in by_id(encoded)] == digests


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(
        spark, write_data_folder(tmp_path, documents=documents(spark, []))
    ).isEmpty()
