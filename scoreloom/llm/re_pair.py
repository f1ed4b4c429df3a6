"""Re-Pair compression of token ids into a grammar that supports random-access decoding.

Frequent pairs of symbols are replaced with new symbols until none remain (Larsson and Moffat,
"Off-line dictionary-based compression", 2000). Each pass replaces many pairs at once: every
occurrence whose pair is more frequent than the two pairs that overlap it.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from scoreloom.llm.arrays import lengths_to_offsets, parent_indices, run_offsets

# A rule stores two symbols and a length, so replacing a less frequent pair saves no space.
MIN_PAIR_FREQUENCY = 4


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar for a sequence of token ids.

    Symbol `s` is the terminal `alphabet[s]` if in range, otherwise the pair
    `rules[s - len(alphabet)]`. `lengths` holds each rule's expanded length, and `sequence` expands
    to the original ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        symbols, alphabet = pd.factorize(ids)
        rules = [np.zeros((0, 2), np.int32)]
        lengths = np.ones(len(alphabet), np.int64)
        # Pair frequencies never increase, so a symbol between two rare pairs is final. The rest
        # stay active, tracking their position and whether they can pair with the next active one.
        output = np.full(len(ids), -1, np.int32)
        positions = np.arange(len(ids), dtype=np.int32)
        symbols = symbols.astype(np.int32)
        can_pair = positions < len(ids) - 1
        while len(symbols):
            pair_starts, rule_ids, can_pair = _pairs_to_replace(
                symbols, can_pair, len(lengths)
            )
            first_occurrences = pair_starts[run_offsets(rule_ids)[:-1]]
            rules.append(
                np.c_[symbols[first_occurrences], symbols[first_occurrences + 1]]
            )
            symbols[pair_starts], symbols[pair_starts + 1] = len(lengths) + rule_ids, -1
            can_pair[pair_starts] = can_pair[pair_starts + 1]
            lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

            is_active = can_pair | np.roll(can_pair, 1)
            is_present = symbols >= 0
            finalised = np.flatnonzero(is_present & ~is_active)
            active = np.flatnonzero(is_present & is_active)
            output[positions[finalised]] = symbols[finalised]
            symbols = symbols.take(active)
            positions = positions.take(active)
            can_pair = can_pair.take(active)
        return cls(
            alphabet,
            np.concatenate(rules),
            lengths[len(alphabet) :],
            output[output >= 0],
        )

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode ids `start:end`, using `lengths` to expand only the rules covering that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.int64), self.lengths.astype(np.int64)]
        )
        left, right = np.pad(
            self.rules.astype(np.int64), ((n_terminals, 0), (0, 0))
        ).T.copy()
        offsets = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        end = offsets[-1] if end is None else min(end, offsets[-1])
        if start >= end:
            return np.zeros(0, "<u4")
        lo = np.searchsorted(offsets, start, "right") - 1
        hi = np.searchsorted(offsets, end)
        symbols = self.sequence[lo:hi].astype(np.int64)
        positions = offsets[lo:hi]
        positions = positions - offsets[lo]
        start = start - offsets[lo]
        end = end - offsets[lo]
        leaves = np.zeros(offsets[hi] - offsets[lo], np.int64)
        while len(symbols):
            leaves[positions] = symbols
            should_expand = (symbols >= n_terminals) & (positions < end)
            if start:
                should_expand &= positions + lengths[symbols] > start
            expand_indices = np.flatnonzero(should_expand)
            symbols = symbols[expand_indices]
            positions = positions[expand_indices]
            left_symbols = left[symbols]
            symbols = np.r_[left_symbols, right[symbols]]
            positions = np.r_[positions, positions + lengths[left_symbols]]
        return self.alphabet.astype("<u4")[leaves[start:end]]

    def to_fields(self) -> dict[str, bytes]:
        """Serialise each array as a one-byte integer width followed by its little-endian values."""
        fields = {}
        for name, values in vars(self).items():
            width = np.min_scalar_type(values.max(initial=0)).itemsize
            fields[name] = bytes([width]) + values.astype(f"<u{width}").tobytes()
        return fields

    @classmethod
    def from_fields(cls, **fields: bytes) -> "Grammar":
        arrays = {
            name: np.frombuffer(b, f"<u{b[0]}", offset=1) for name, b in fields.items()
        }
        return cls(**arrays | {"rules": arrays["rules"].reshape(-1, 2)})


def _pairs_to_replace(
    symbols: np.ndarray, can_pair: np.ndarray, symbol_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one pass's replacement positions, their new 0-based rule ids and updated `can_pair`."""
    positions = np.flatnonzero(can_pair)
    pair_keys = symbols[:-1] * np.int64(symbol_count)
    pair_keys += symbols[1:]
    positions, counts = _group_positions_by_key(
        pair_keys.take(positions), positions, symbol_count**2
    )
    positions = positions[np.repeat(counts >= MIN_PAIR_FREQUENCY, counts)]
    counts = counts[counts >= MIN_PAIR_FREQUENCY]

    # Break ties randomly. In text order, a long repeat would shrink by only one symbol per pass.
    shuffled = np.random.default_rng(0).permutation(len(counts))
    pair_ids = np.arange(len(counts))
    ranks = np.empty(len(counts), np.int32)
    priority = np.zeros(len(symbols), np.int32)
    ranks[
        shuffled[_group_positions_by_key(counts[shuffled], pair_ids, len(symbols))[0]]
    ] = (pair_ids + 1)
    priority[positions] = ranks.repeat(counts)
    selected = np.flatnonzero(_select_non_overlapping_pairs(priority).take(positions))
    n_selected = np.diff(np.searchsorted(selected, lengths_to_offsets(counts)))
    positions = positions.take(selected)
    is_frequent = np.repeat(n_selected >= MIN_PAIR_FREQUENCY, n_selected)
    priority[positions[~is_frequent]] = 0
    return (
        positions[is_frequent],
        parent_indices(n_selected[n_selected >= MIN_PAIR_FREQUENCY]),
        priority > 0,
    )


def _group_positions_by_key(
    keys: np.ndarray, positions: np.ndarray, key_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ascending `positions` by key and return them with the count per key.

    May overwrite `keys`: packing key and position into one integer and sorting that is several
    times faster than an argsort.
    """
    position_bits = int(positions.max(initial=0)).bit_length()
    if key_limit << position_bits >= 2**63:
        order = np.argsort(keys, kind="stable")
        return positions[order], np.diff(run_offsets(keys[order]))
    keys <<= position_bits
    keys |= positions
    keys.sort()
    positions = keys & (1 << position_bits) - 1
    keys >>= position_bits
    return positions, np.diff(run_offsets(keys))


def _select_non_overlapping_pairs(priority: np.ndarray) -> np.ndarray:
    """Flag pairs with no higher-priority overlap, taking every other pair in single-symbol runs."""
    is_selected = priority > 0
    repeats = np.flatnonzero(is_selected[1:] & (priority[1:] == priority[:-1])) + 1
    is_selected[:-1] &= priority[:-1] >= priority[1:]
    is_selected[1:] &= priority[1:] >= priority[:-1]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    is_selected[repeats[(repeats - run_starts) % 2 == 0]] = False
    return is_selected
