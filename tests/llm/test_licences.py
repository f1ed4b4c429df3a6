import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnotnull, lit

from scoreloom.llm.jobs import licence_scan
from scoreloom.llm.licence_templates import MIT, LicenceTemplate, standard_templates
from scoreloom.llm.licences import SPELLING_VARIANTS, TemplateIndex, scan_licences
from tests.llm.made_up import EDGE_CASE_TEXTS, by_id, documents, generate_prose

TEMPLATES = standard_templates()
INDEX = TemplateIndex(TEMPLATES, 0.8)


def bigrams(text: str) -> set:
    return set(
        pairwise(
            SPELLING_VARIANTS.get(w, w) for w in re.findall(r"[^\W_]+", text.lower())
        )
    )


def dice(left: set, right: set) -> float:
    return 2 * len(left & right) / (len(left) + len(right))


def test_each_template_matches_only_itself():
    results = INDEX.matches(pa.array([template.text for template in TEMPLATES]))
    assert [[(m[0], m[2]) for m in row] for row in results] == [
        [(t.licence, 1)] for t in TEMPLATES
    ]


def test_pruning_does_not_miss_brute_force_matches():
    rng = random.Random(2)
    bigram_sets = [bigrams(template.text) for template in TEMPLATES]
    # Synthetic data: licence texts with words replaced at random.
    texts = [
        " ".join(
            f"x{n}" if rng.random() < 0.07 else w
            for n, w in enumerate(template.text.split())
        )
        for template in TEMPLATES[:12] * 10 + TEMPLATES
    ]
    for text, matches in zip(texts, INDEX.matches(pa.array(texts)), strict=True):
        assert matches or max(dice(bigrams(text), grams) for grams in bigram_sets) < 0.8
        for licence, _, coefficient, start, length in matches:
            passage = bigrams(
                " ".join(re.findall(r"[^\W_]+", text)[start : start + length])
            )
            refs = [
                b
                for b, t in zip(bigram_sets, TEMPLATES, strict=True)
                if t.licence == licence
            ]
            assert coefficient >= 0.8
            assert pytest.approx(coefficient) in [dice(passage, ref) for ref in refs]


def test_detects_licences_with_long_insertions_or_repeats():
    words = MIT.split()
    filler = [f"x{n}" for n in range(150)]
    amended = " ".join(words[:80] + filler[:60] + words[80:])
    repeated = " ".join(words + filler[:70] + ["of", "the"] + filler[70:] + words)
    results = INDEX.matches(pa.array([amended, repeated, "All rights reserved. " * 3]))
    licences = [[match[0] for match in matches] for matches in results]
    assert licences == [["MIT"], ["MIT"] * 2, ["All-Rights-Reserved"] * 3]


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Rooms are available under the terms of the lease agreed in May.", []),
        ("This work is licensed under the Acme Commercial License.", []),
        (
            "This project is licensed under the GNU General Public License. See below.",
            ["GPL"],
        ),
        (
            "This project is licensed under the GNU General Public License, v. 3.",
            ["GPL-3.0"],
        ),
        ("This work is licensed under CC BY-NC 2.0 by its author.", ["CC-BY-NC-2.0"]),
        ("The code is provided under the terms of the MIT licence, as is.", ["MIT"]),
    ],
)
def test_notice_matches_only_the_named_licence(text, licences):
    assert [
        match[0] for match in INDEX.matches(pa.array([text, "MIT License"]))[0]
    ] == licences


def test_detects_notices_anywhere_in_long_text(spark):
    filler = generate_prose(random.Random(3), 40_000)
    commented = "\n".join(f"# {line.upper()}" for line in MIT.splitlines())
    text = f"{filler} zz Licenced under cc-by-nc 4.0 zz {filler} zz\n{commented}"
    (row,) = scan_licences(documents(spark, [text])).collect()
    assert (row.licence, row.category, row.dice) == ("MIT", "permissive", 1)
    assert [(m.licence, m.first_word) for m in row.matches][1:] == [
        ("CC-BY-NC-4.0", 40_001)
    ]


def test_handles_edge_cases_ties_and_column_name_collisions(spark):
    tied = [
        LicenceTemplate("First", "x", "use it freely"),
        LicenceTemplate("Second", "x", "Use it, freely!"),
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, "use it freely"]).withColumn(
        "dice", lit("clash")
    )
    rows = by_id(scan_licences(docs.union(docs), tied))
    assert {(r.licence, r.dice, len(r.matches)) for r in rows[:-2]} == {(None, 0, 0)}
    assert [row.licence for row in rows[-2:]] == ["First", "First"]
    assert scan_licences(documents(spark, [])).isEmpty()


def test_job_flags_exactly_the_documents_with_a_notice(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected_df = docs.filter(col("text").rlike("(?i)license|rights reserved")).select(
        "doc_id"
    )
    actual_df = (
        licence_scan(spark, sample_dir).filter(isnotnull("licence")).select("doc_id")
    )
    assert by_id(actual_df) == by_id(expected_df) != []
