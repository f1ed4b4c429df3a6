import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from scoreloom.llm.jobs import quality_verdicts
from scoreloom.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_prose,
    split_words,
)


def compute_base_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


@pytest.fixture(scope="module")
def references(spark):
    rng, langs = random.Random(4), ["en", "de"] * 30
    return fit_references(
        documents(
            spark, [generate_prose(rng, 200, lang) for lang in langs], langs=langs
        )
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [3, 3]]), np.array([1.0, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_base_metrics_match_brute_force(spark, references):
    rng = random.Random(5)
    noise = ["".join(rng.choices("ab é#\n", k=rng.randint(0, 500))) for _ in range(60)]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *noise,
            generate_prose(rng, 50_000),
            generate_prose(rng, 49),
        ],
    )
    for row in evaluate_quality(
        docs.withColumn("n_words", lit("clash")), references
    ).collect():
        assert compute_base_metrics(row.text).items() <= row.asDict().items()
        assert not (row.kept and row.base_failed)


def test_filter_keeps_prose_and_drops_corrupted_text(spark, references):
    rng = random.Random(6)
    clean = [generate_prose(rng, length) for length in (50, 60, 300, 9000)]
    words = generate_prose(rng, 200).split()
    # Synthetic data: deliberately corrupted text.
    corrupted = [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]
    corrupted.append(
        " ".join(word for word in generate_prose(rng, 900).split() if len(word) > 5)
    )
    corrupted.append(" ".join(str(rng.getrandbits(20)) for _ in words))
    docs = documents(spark, clean + corrupted).withColumn("kept", lit("clash"))
    rows = by_id(filter_by_quality(docs.union(docs), references))
    assert [(row.text, row.kept) for row in rows] == [
        (t, "clash") for t in clean for _ in "12"
    ]


def test_missing_or_wrong_language_falls_back_to_nearest_reference(spark, references):
    texts = [generate_prose(random.Random(7), 200, lang) for lang in ("de", "en", "de")]
    rows = by_id(
        evaluate_quality(documents(spark, texts, langs=[None, "xx", "en"]), references)
    )
    assert [row.reference_lang for row in rows if row.kept] == ["de", "en", "de"]


def test_rare_language_uses_only_character_distance(spark):
    rng = random.Random(16)
    latin = "abcdefghijklmnopqrstuvwxyz"
    # Synthetic data: meaningless Cyrillic and Thai text, plus deliberately corrupted text.
    cyrillic = "абцдефгхийклмнопярстувшжыз"
    to_cyrillic = str.maketrans(latin + latin.upper(), cyrillic + cyrillic.upper())
    clean = [generate_prose(rng, 400).translate(to_cyrillic) for _ in range(8)]
    clean.append(
        " ".join("".join(rng.choices("กขคงจชดตทนบปมยรลวสห", k=90)) for _ in range(400))
    )
    corrupted = [clean[0].upper(), clean[1].replace(" ", " ### ")]
    texts = [generate_prose(rng, 200) for _ in range(20)] + clean + corrupted
    docs = documents(spark, texts, langs=["en"] * 20 + ["ru"] * 8 + ["th", "ru", "xx"])
    rare_lang_rows = by_id(evaluate_quality(docs))[20:]
    assert [row.kept for row in rare_lang_rows] == [True] * 9 + [False] * 2
    assert all(
        row.char_distance > 0 and row.word_distance is None for row in rare_lang_rows
    )
    assert [row.text for row in by_id(filter_by_quality(docs))] == texts[:-2]


def test_fits_one_reference_per_language_at_high_cardinality(spark):
    rng = random.Random(17)
    # Synthetic languages: each appends its own suffix to every word.
    langs = [chr(ord("一") + offset) for offset in range(520)]
    samples = [generate_prose(rng, 200) for _ in range(10)]
    texts = [re.sub(r"(?<=\w)\b", lang, sample) for lang in langs for sample in samples]
    doc_langs = [lang for lang in langs for _ in samples]
    docs = documents(
        spark, [*texts, texts[-1], texts[-1]], langs=[*doc_langs, langs[0], None]
    )
    rows = by_id(evaluate_quality(docs).drop("text"))
    assert [row.reference_lang for row in rows if row.kept] == [
        *doc_langs,
        langs[-1],
        langs[-1],
    ]


def test_falls_back_to_base_rules_without_references(spark):
    rows = by_id(
        evaluate_quality(documents(spark, [None, generate_prose(random.Random(8), 80)]))
    )
    assert [(row.kept, row.char_distance) for row in rows] == [
        (False, None),
        (True, None),
    ]
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_verdicts_match_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    df = (
        quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02
