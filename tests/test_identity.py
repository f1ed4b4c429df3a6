"""Tests for record linkage and near-duplicate detection. The student data is synthetic."""

from collections import Counter

import pytest

from scoreloom.identity.linkage import probabilistic_student_linkage
from scoreloom.identity.near_duplicates import near_duplicate_students
from tests.made_up import read_rows, write_tables


def link_with_masked_ids(
    spark, sample_dir: str, output_dir, get_overrides
) -> list[tuple]:
    """Run linkage with every fourth known student's ID masked in the staged feed.

    Apply `get_overrides(row)` to each masked row and return (link, true ID) pairs for those rows.
    """
    tables = {
        name: read_rows(sample_dir, name)
        for name in ("students", "demographics", "feed_staged")
    }
    masked_ids = set(
        sorted({student["cb_id"] for student in tables["students"]} - {None})[::4]
    )
    true_ids = {
        row["row_id"]: row["cb_id"]
        for row in tables["feed_staged"]
        if row["cb_id"] in masked_ids
    }
    for row in tables["feed_staged"]:
        if row["row_id"] in true_ids:
            row |= {"cb_id": None, **get_overrides(row)}
    links = probabilistic_student_linkage(
        spark, write_tables(output_dir, **tables)
    ).collect()
    assert len({link.row_id for link in links}) == len(links) and len(true_ids) > 200
    return [(link, true_ids[link.row_id]) for link in links if link.row_id in true_ids]


def precision_and_recall(results: list[tuple]) -> tuple[float, float]:
    correct = [
        link.cb_id == true_id for link, true_id in results if link.status == "linked"
    ]
    return sum(correct) / len(correct), sum(correct) / len(results)


def test_recovers_masked_ids(spark, sample_dir, tmp_path):
    precision, recall = precision_and_recall(
        link_with_masked_ids(spark, sample_dir, tmp_path, lambda _: {})
    )
    assert precision >= 0.99 and recall >= 0.93


def test_recovers_masked_ids_with_changed_surname_and_no_contacts(
    spark, sample_dir, tmp_path
):
    def change_surname_and_clear_contacts(_: dict) -> dict:
        return {"name_last": "Other", "email": None, "phone": None}

    precision, recall = precision_and_recall(
        link_with_masked_ids(
            spark, sample_dir, tmp_path, change_surname_and_clear_contacts
        )
    )
    assert precision >= 0.99 and recall >= 0.7


@pytest.mark.parametrize("contacts", [{}, {"email": None, "phone": None}])
def test_matches_misspelt_first_name_without_birth_date(
    spark, sample_dir, tmp_path, contacts
):
    def add_typo_and_clear_birth_date(row: dict) -> dict:
        name = row["name_first"] or ""
        index = row["row_id"] % (len(name) + 1)
        return {
            "name_first": f"{name[:index]}x{name[index:]}",
            "birth_date": None,
            **contacts,
        }

    results = link_with_masked_ids(
        spark, sample_dir, tmp_path, add_typo_and_clear_birth_date
    )
    assert sum(link.cb_id == true_id for link, true_id in results) >= 0.9 * len(results)


def test_tied_candidates_split_match_probability(spark, sample_dir, tmp_path):
    tables = {name: read_rows(sample_dir, name) for name in ("students", "feed_staged")}
    shared_fields = {"birth_date": "2003-04-05", "school_code": "77", "ai_code": "77"}
    candidate = {"first_name": "Quilla", "last_name": "Zork", **shared_fields}
    tables["students"] += [
        {"student_key": -n, "cb_id": f"r{n}", **candidate} for n in range(1, 6)
    ]
    row = {"row_id": -1, "name_first": "Quilla", "name_last": "Zork", **shared_fields}
    tables["feed_staged"].append(row)
    links_df = probabilistic_student_linkage(spark, write_tables(tmp_path, **tables))
    link = links_df.filter("row_id = -1").first()
    assert (link.status, link.match_probability) == (
        "review",
        pytest.approx(0.2, abs=0.01),
    )


def test_siblings_are_not_linked(spark, sample_dir, tmp_path):
    def get_sibling_overrides(_: dict) -> dict:
        return {"name_first": "Younger", "birth_date": "2009-09-09"}

    results = link_with_masked_ids(spark, sample_dir, tmp_path, get_sibling_overrides)
    assert not [link for link, _ in results if link.status == "linked"]


def test_returns_one_result_per_row_with_missing_or_unknown_id(
    spark, odd_dir, empty_dir
):
    known_ids = {student["cb_id"] for student in read_rows(odd_dir, "students")} - {""}
    expected = {
        (row["row_id"], "unknown_id" if student_id else "missing_id")
        for row in read_rows(odd_dir, "feed_staged")
        if (student_id := (row["cb_id"] or "").strip(" ")) not in known_ids
    }
    links = probabilistic_student_linkage(spark, odd_dir).collect()
    assert Counter((link.row_id, link.reason) for link in links) == Counter(expected)
    assert all(0 <= link.match_probability <= 1 for link in links)
    assert probabilistic_student_linkage(spark, empty_dir).collect() == []


def test_near_duplicate_detection_handles_many_duplicates_and_long_names(
    spark, tmp_path
):
    def build_student(key: int, cb_id: str, first_name: str) -> dict:
        return {
            "student_key": key,
            "cb_id": cb_id,
            "first_name": first_name,
            "last_name": "Lee",
            "birth_date": "x",
        }

    # Comparing these duplicates pairwise would take five billion comparisons.
    duplicates = [build_student(key, "same", "Ann") for key in range(100_000)]
    long_name = "ab" * 1500
    name_variants = [
        build_student(-1, "a", "Anne"),
        build_student(-2, "b", long_name),
        build_student(-3, "c", long_name + "z"),
    ]
    pairs_df = near_duplicate_students(
        spark, write_tables(tmp_path, students=duplicates + name_variants)
    )
    assert dict(pairs_df.groupBy("left_key").count().collect()) == {-1: 100_000, -3: 1}
