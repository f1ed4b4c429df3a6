"""Reading texts inside tasks, a few megabytes at a time.

Texts stay the UTF-8 bytes that Arrow delivered. Words are spans of those bytes, and whatever
needs Python is done once per distinct word of a chunk.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.types import StructType

from scoreloom.llm.arrays import (
    Lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_weight,
)

# A task's memory follows this size and its longest text, whatever Spark's batch size is.
CHUNK_BYTES = 2**22

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(column: str | Column = "text") -> Column:
    """A text as every operator reads it: null is empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def word_count(column: str | Column = "text") -> Column:
    """The number of runs between ASCII white space; null has none."""
    return regexp_count(coalesce(column, lit("")), lit(WORD_PATTERN)).cast("bigint")


def with_struct_fields(rows: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Add a struct's fields as columns, in place of any columns of the same names."""
    return rows.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema).names}
    )


def chunked_udf(
    function: Callable[..., pa.Array], schema: str
) -> Callable[..., Column]:
    """A column function that gives `function` its arguments in chunks, sized by the first one."""

    def chunked(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in _chunk_slices(columns[0]):
                yield function(*(column[rows] for column in columns))

    chunked.__name__ = function.__name__
    return arrow_udf(chunked, schema)


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches into chunks by the size of their `text` column."""
    for batch in batches:
        for rows in _chunk_slices(batch["text"]):
            yield batch[rows]


def _chunk_slices(column: pa.Array) -> Iterator[slice]:
    if pa.types.is_list(column.type):
        sizes = (
            column.value_lengths().fill_null(0).to_numpy()
            * column.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    return slices_by_weight(sizes, CHUNK_BYTES)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def utf8_bytes(texts: pa.Array) -> Lists:
    """The bytes of strings or binaries that are not null, without copying them."""
    return Lists.from_binary(texts, np.uint8)


def byte_classes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """The class of the character that each byte of valid UTF-8 is part of."""
    ascii_classes = bytes(classify(chr(code)) for code in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    wide = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[wide].tobytes().decode().encode("utf-32-le"), np.uint32)
    encoded = pa.array(codes).dictionary_encode()
    distinct = np.array(
        [classify(chr(code)) for code in encoded.dictionary.to_pylist()], np.uint8
    )
    classes[wide] = distinct[encoded.indices.to_numpy()][
        np.cumsum(data[wide] >= 0xC0) - 1
    ]
    return classes


def is_character_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def lookup_word_indices(words: pa.Array, known: list[str] | pa.Array) -> np.ndarray:
    """Each word's position among the known ones, or -1."""
    found = pc.index_in(words, value_set=pa.array(known, words.type))
    return found.fill_null(-1).to_numpy().astype(np.int64)


class Words:
    """The longest runs of the bytes marked `inside`, for all texts of a chunk.

    Word `i` is the bytes `starts[i]:ends[i]`; text `t` has the words `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: Lists, inside: np.ndarray):
        continues = np.zeros(len(inside) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[texts.offsets] = False
        self.texts, self.inside = texts, inside
        self.starts = np.flatnonzero(inside & ~continues[:-1])
        self.ends = np.flatnonzero(inside & ~continues[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Words as `WORD_PATTERN` finds them."""
        data = (texts := utf8_bytes(texts)).values
        return cls(texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Runs of letters and digits of any script."""
        texts = utf8_bytes(texts)
        return cls(texts, byte_classes(texts.values, str.isalnum).view(bool))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        return parent_indices(self.counts)

    @cached_property
    def strings(self) -> pa.LargeStringArray:
        packed = Lists(
            self.texts.values[self.inside], lengths_to_offsets(self.ends - self.starts)
        )
        return packed.to_binary().view(pa.large_string())

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeStringArray:
        """The chunk's distinct words."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """Each word's position in the vocabulary."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    def spaced(self) -> Lists:
        """Every word followed by one space, so that consecutive words form a phrase."""
        empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        return utf8_bytes(pc.binary_join_element_wise(self.strings, empty, space))

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which `width` consecutive words of one text start."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def per_text(self, words: np.ndarray) -> np.ndarray:
        """How many of the selected words each text has."""
        return np.bincount(self.text_of[words], minlength=len(self.counts))
