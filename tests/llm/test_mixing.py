import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scoreloom.llm.jobs import source_mix, build_training_mix
from scoreloom.llm.mixing import capped_targets, mix_sources, split_quotas
from tests.llm.made_up import by_id, write_data_folder, documents, split_words


def test_redistributes_excess_until_targets_are_within_caps():
    assert capped_targets([10, 1000, 200], [3, 1, 2], Fraction(1815), 2) == [
        20,
        1395,
        400,
    ]
    assert capped_targets([10, 0, 30], [1, 5, 0], Fraction(60), 2) == [20, 0, 0]


def test_quota_split_is_exact_and_independent_of_requested_shards():
    quotas = np.array([7000, 0, 1, 2999])
    all_shards = list(split_quotas(quotas, 100, range(100), seed=1))
    offsets, counts = (
        np.array([shard[column] for shard in all_shards]) for column in (1, 2)
    )
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 100).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.7 * 0.3, rel=0.4)
    subset_counts = [
        shard[2] for shard in split_quotas(quotas, 100, range(40, 43), seed=1)
    ]
    assert (subset_counts == counts[40:43]).all()


def test_mix_meets_source_targets_and_shuffles_shards(spark):
    rng = random.Random(9)
    sources = rng.choices(["hot", "small", None, "unwanted"], [10, 1, 4, 1], k=3000)
    texts = [
        rng.choice([None, ""]) if n % 50 == 0 else "w " * (n % 40) for n in range(3000)
    ]
    docs = documents(spark, texts, sources=sources).withColumn("shard", lit("clash"))
    options = {"budget": 1.25, "max_epochs": 3, "block_size": 500, "shard_blocks": 16}
    mix = mix_sources(docs, {"hot": 1, "small": 2, None: 1}, **options)
    samples = mix.placed.collect()

    word_counts = Counter()
    for sample in samples:
        word_counts[sample.row.source] += len(split_words(sample.row.text))
    for source, size, target in mix.sources.collect():
        assert word_counts[source] == pytest.approx(target, abs=5)
        assert target == {"small": 3 * size, "unwanted": 0}.get(source, target)
    assert len({(sample.row.doc_id, sample.epoch) for sample in samples}) == len(
        samples
    )
    first_shard = [sample.row for sample in samples if sample.shard == 0]
    assert len({row.source for row in first_shard}) > 1 and first_shard != sorted(
        first_shard
    )
    assert mix.documents.columns == docs.columns and first_shard[0].shard == "clash"

    rerun = mix_sources(docs.repartition(5), {"hot": 1, "small": 2, None: 1}, **options)
    assert [
        sample.row for sample in rerun.placed.collect() if sample.shard == 0
    ] == first_shard


def test_job_weights_sources_in_code_point_order_with_nulls_last(spark, tmp_path):
    sources = [source for source in ("a", "é", None, "Z") for _ in range(100)] + ["a"]
    docs = documents(spark, ["w w"] * 400 + [None], sources=sources)
    rows = by_id(source_mix(spark, write_data_folder(tmp_path, documents=docs)))
    targets = {"Z": 400, "a": 400 / 3, "é": 800 / 3, None: 400}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(
            target, abs=1
        )
    assert len(rows) == 401 and all(row.taken <= 2 * row.size for row in rows)


def test_job_report_matches_training_mix(spark, tmp_path):
    docs = documents(
        spark, ["w " * (1 + n % 7) for n in range(300)], sources=[*"abc"] * 100
    )
    doc_counts = Counter(
        row.doc_id for row in build_training_mix(docs).documents.collect()
    )
    rows = by_id(source_mix(spark, write_data_folder(tmp_path, documents=docs)))
    expected = [(doc_counts[n], doc_counts[n] * (1 + n % 7)) for n in range(300)]
    assert [(row.uses, row.taken) for row in rows] == expected


def test_long_documents_are_not_split_and_duplicates_are_sampled_together(spark):
    docs = documents(spark, ["w " * 100_000] * 2, ids=[None, None])
    assert mix_sources(docs, {"web": 1}, budget=0.7).documents.count() == 2
    assert mix_sources(docs, {"web": 1}, budget=0.4).documents.count() == 0


def test_handles_empty_input(spark, tmp_path):
    assert source_mix(
        spark, write_data_folder(tmp_path, documents=documents(spark, []))
    ).isEmpty()
