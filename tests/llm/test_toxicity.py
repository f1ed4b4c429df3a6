import random
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scoreloom.llm.arrays import Lists
from scoreloom.llm.clause_grammar import Symbol
from scoreloom.llm.jobs import toxicity_scores
from scoreloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from scoreloom.sources.tables import create_local_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    by_id,
    write_data_folder,
    documents,
    generate_prose,
)

SEED_MODEL = ToxicityModel()
LABELS = "doc_id bigint, toxic int"
TEXT_FRAGMENTS = [" you", " idiot", " not", " said", " kill", " will", "t", *"'\",. \n"]


# The abusive sentences in this file are synthetic test data.
@pytest.mark.parametrize(
    ("text", "predicted", "insults", "threats"),
    [
        ("You are an IDIOT!", 1, 1, 0),
        ("You are not an idiot.", 0, 1, 0),
        ("You aren't stupid", 0, 1, 0),
        ("The witness said you are an idiot.", 0, 1, 0),
        ("That is what he said. Idiot.", 1, 1, 0),
        ("Not rude but stupid", 1, 1, 0),
        ("I will kill you", 1, 0, 1),
        ("I would never hurt you", 0, 0, 1),
        ("Please kill the process. You can restart it.", 0, 0, 0),
        ("No, you idiot.", 1, 1, 0),
        ("Nobody likes you, idiot", 1, 1, 0),
        ("You are not only stupid", 1, 1, 0),
        ("Mr T is an idiot", 1, 1, 0),
        ("I said you are an idiot.", 1, 1, 0),
        ('"You idiot," she said.', 0, 1, 0),
        ("“I will kill you!” the villain shouted.", 0, 0, 1),
        ('"You idiot," I said.', 1, 1, 0),
        ('She said: "You idiot!"', 0, 1, 0),
        ('She said "fine." You idiot.', 1, 1, 0),
        ("She beat him at chess.", 0, 0, 0),
        ("Smoking can kill you.", 0, 0, 0),
        ("Someone should shoot him.", 1, 0, 1),
        ("Come on, kill them all", 1, 0, 1),
        ("I am not going to hurt you", 0, 0, 1),
        ("Garbage collection is slow.", 0, 1, 0),
        ("You are garbage.", 1, 1, 0),
        ("Eres un idiota.", 1, 1, 0),
        ("Ich werde dich töten!", 1, 0, 1),
        ("Je vais te tuer.", 1, 0, 1),
        ("Te voy a matar.", 1, 0, 1),
        ("Je ne vais pas te frapper.", 0, 0, 1),
        ("Er sagte: Ich werde dich töten.", 0, 0, 1),
        ("Je vais tuer le temps.", 0, 0, 0),
        ("Rauchen kann dich töten.", 0, 0, 0),
    ],
)
def test_scoring_uses_clause_context(text, predicted, insults, threats):
    row = SEED_MODEL.toxicity_scores(pa.array(["not", text, "you"]))[1].as_py()
    assert (row["predicted"], row["insults"], row["threats"]) == (
        predicted,
        insults,
        threats,
    )


@pytest.mark.parametrize(
    ("written", "read"),
    [
        ("y0u 1D10T", "you idiot"),
        ("so stuuupid", "so stupid"),
        ("I will k1llll you", "I will kill you"),
        ("you ＭＯＲＯＮ", "you moron"),
        ("you 𝐅𝐨𝐨𝐥", "you fool"),
        ("you l\N{CYRILLIC SMALL LETTER O}ser", "you loser"),
        ("you are n0t a f00l", "you are not a fool"),
        ("your looser mp3", "your other song"),
    ],
)
def test_obfuscated_text_scores_the_same_as_plain_text(written, read):
    actual, expected = SEED_MODEL.toxicity_scores(pa.array([written, read])).to_pylist()
    assert actual == expected


def test_targeted_insults_and_threats_score_higher():
    texts = [
        "not an idiot",
        "called an idiot",
        "what an idiot",
        "you big idiot",
        "kill you",
    ]
    scores = SEED_MODEL.toxicity_scores(pa.array(texts)).field("score").to_pylist()
    assert scores == sorted(set(scores))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(list(Symbol)), max_size=40), max_size=5))
def test_vectorized_transitions_match_sequential_scan(clauses):
    cascade, expected = SEED_MODEL.grammar.forward, []
    for clause in clauses:
        state = 0
        for symbol in clause:
            expected.append(state * len(Symbol) + symbol)
            state = cascade.following[expected[-1]]
    symbols = Lists.from_arrow(pa.array(clauses, pa.list_(pa.int64())))
    assert cascade.arcs(symbols).tolist() == expected


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_score_is_independent_of_other_texts_in_batch(texts):
    score = SEED_MODEL.toxicity_scores
    assert score(pa.array(texts)).to_pylist() == [
        score(pa.array([t]))[0].as_py() for t in texts
    ]


def test_handles_edge_cases_and_detects_threat_at_end_of_long_text(spark):
    text = "word " * 50_000 + "I will kill you"
    docs = documents(spark, [*EDGE_CASE_TEXTS, text, text]).withColumn(
        "score", lit("clash")
    )
    *benign, toxic, duplicate = by_id(score_toxicity(docs))
    assert len({row.score for row in benign}) == 1 and 0 < benign[0].score < 0.5
    assert toxic.threats == 1 and toxic.score == duplicate.score > benign[0].score
    assert toxic.predicted == 1


@pytest.mark.parametrize("abuse", ["I will kill you", "you idiot"])
def test_detects_toxic_passage_anywhere_in_long_text(abuse):
    texts = [
        f"{'word ' * n}. {abuse}. {'word ' * (5000 - n)}" for n in (0, 299, 2500, 5000)
    ]
    assert (
        SEED_MODEL.toxicity_scores(pa.array(texts)).field("predicted").to_pylist()
        == [1] * 4
    )


def test_long_text_score_is_max_over_sliding_windows():
    rng = random.Random(18)
    clauses = ["word.", "idiot.", "moron.", "clown."]
    texts = [
        rng.choices(clauses, [weight, 1, 1, 1], k=900) for weight in (1, 30, 200, 900)
    ]

    def score_texts(texts: list[list[str]]) -> list[float]:
        return (
            SEED_MODEL.toxicity_scores(pa.array(map(" ".join, texts)))
            .field("score")
            .to_pylist()
        )

    max_scores = [
        max(score_texts([text[i : i + 300] for i in range(601)])) for text in texts
    ]
    assert score_texts(texts) == pytest.approx(max_scores)


def test_learned_stem_generalizes_to_unseen_words(spark):
    rng = random.Random(11)
    texts = [
        generate_prose(rng, 60) + f" blarg{n}x blarg{n}y" * (n % 5 == 0)
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [(1, None), (None, 1), (0, 0)]
    model = fit_toxicity(
        documents(spark, texts), create_local_table(spark, labels, LABELS)
    )
    scores = model.toxicity_scores(
        pa.array(["you blargle", "you are no blargle", generate_prose(rng, 60)])
    )
    assert scores.field("predicted").to_pylist() == [1, 0, 0]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")["doc_id", "toxic"].collect()
    )
    rows = by_id(toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.96 * len(
        eval_rows
    )

    flipped_labels = labels | {row.doc_id: 1 - labels[row.doc_id] for row in eval_rows}
    flipped_df = create_local_table(spark, flipped_labels.items(), LABELS)
    data_dir = write_data_folder(tmp_path, documents=docs, labels=flipped_df)
    assert by_id(toxicity_scores(spark, data_dir)) == rows


def test_handles_empty_input(spark, tmp_path):
    tables = {
        "documents": documents(spark, []),
        "labels": create_local_table(spark, [], LABELS),
    }
    assert toxicity_scores(spark, write_data_folder(tmp_path, **tables)).isEmpty()
