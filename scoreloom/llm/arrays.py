"""Ragged arrays stored as flat values and offsets, so tasks can avoid per-element loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield balanced consecutive slices, each weighing at most `max_weight` plus its last row."""
    cumulative_weights = lengths_to_offsets(weights + 1)
    n_slices = -(-cumulative_weights[-1] // max_weight)
    for start, end in pairwise(
        run_offsets(
            cumulative_weights[:-1] * n_slices // max(cumulative_weights[-1], 1)
        )
    ):
        yield slice(start, end)


@dataclass(frozen=True)
class Lists:
    """A ragged array in which list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Lists":
        """Convert an Arrow list array, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype) -> "Lists":
        """Return a zero-copy view of each string or binary value as a list of `dtype`."""
        _, offsets, data = (array := array.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def grouped(
        cls, values: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> "Lists":
        """Group values into `n_groups` lists by group id, preserving order within each group."""
        order = np.argsort(group_ids, kind="stable")
        return cls(
            values[order],
            lengths_to_offsets(np.bincount(group_ids, minlength=n_groups)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __add__(self, other: "Lists") -> "Lists":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Lists(np.concatenate([self.values, other.values]), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Lists":
        return Lists.from_binary(self.to_binary().take(indices), self.values.dtype)

    def joined(self, group_offsets: np.ndarray) -> "Lists":
        """Concatenate each group of consecutive lists."""
        return Lists(self.values, self.offsets[group_offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return a zero-copy view of each list's raw bytes."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])
