"""Synthetic documents for the tests; none of the text is real."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.tables import create_local_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words\n",
    "I'll say it's 'd'oh: we've 1,234.5%!  They'RE \n\n  done's'",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}\N{EM SPACE}wide\x1cseparator\x85next\0nul",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 中文字 ²½ 👩‍👩‍👧",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|><|endof",
    "text|> ends the token that the text before began",
    "same line\n \nsame line\n \nsame line \n#*$%&|<>",
]

_COMMON_WORDS = {
    "en": "the of and to a in is that it with as for".split(),
    "de": "der die und in den von zu das mit sich des auf".split(),
}
_SYLLABLES = "an er th on re in ed nd ha at en es ou ti st".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random sentences from common words and nonsense words."""
    words = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        if rng.random() < 0.35:
            word = rng.choices(
                _COMMON_WORDS[lang], [1 / rank for rank in range(1, 13)]
            )[0]
        if not words or words[-1].endswith("."):
            word = word.capitalize()
        words.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, *, ids=None, langs=None, sources=None
) -> DataFrame:
    """Create a three-partition DataFrame of documents; ids default to the indices of `texts`."""
    rows = zip(
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
        strict=True,
    )
    return create_local_table(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def write_data_folder(folder, **tables: DataFrame) -> str:
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def by_id(rows: DataFrame) -> list:
    return sorted(rows.collect(), key=lambda row: (row[0] is None, row[0]))
