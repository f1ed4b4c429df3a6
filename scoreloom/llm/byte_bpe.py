"""Byte-level BPE pre-tokenization and merge rules, loaded from a tokenizer file."""

import heapq
import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, normalizers

from scoreloom.llm.arrays import Lists, lengths_to_offsets, parent_indices, run_offsets
from scoreloom.llm.texts import byte_classes, is_character_start, utf8_bytes

# Longer words are merged with a heap, because the vectorised path needs one pass per merge.
SHORT_WORD_BYTES = 48

# Suffixes that the byte-level pre-tokenizer splits off as words, including the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a tokenizer file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


class ByteBpe:
    """A tokenizer's vocabulary and merges. Its truncation and padding settings are not used."""

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec, tokenizer_file)
        vocab = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        self.special = {
            added_token["content"].encode(): added_token["id"]
            for added_token in spec["added_tokens"]
        }
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: token for token, token_id in self.special.items()}
        self.tokens = utf8_bytes(
            pa.array([tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)])
        )
        self.byte_ids = np.array([vocab[character] for character in alphabet])
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self.merged = np.array([vocab[left + right] for left, right in merges])
        self.joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self.joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts, returning the words and the index of each text's first word.

        Merges never cross word boundaries.
        """
        texts = utf8_bytes(texts)
        longest_first = sorted(self.special, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        data = texts.values.data
        text_spans = pairwise(texts.offsets.tolist())
        special_spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]
        is_hard_boundary = np.zeros(len(texts.values) + 1, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[
            np.array(special_spans, np.int64)
        ] = True
        is_word_start = _mark_word_starts(texts.values, is_hard_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        offsets = np.flatnonzero(is_word_start)
        words = Lists(texts.values, offsets).to_binary().dictionary_encode()
        return words, np.searchsorted(offsets, texts.offsets)

    def merge(self, words: Lists) -> Lists:
        """Encode each word by repeatedly merging the lowest-ranked pair, leftmost first on ties.

        Long words are first split between bytes that no merge joins, which leaves the ids
        unchanged. In scripts without spaces, this turns sentences into short, recurring pieces.
        """
        data = words.values
        is_boundary = np.zeros(len(words.values) + 1, bool)
        positions = np.flatnonzero(
            np.repeat(words.lengths > SHORT_WORD_BYTES, words.lengths)
        )
        if not len(positions):
            return self._merge_whole(words)
        is_boundary[positions], is_boundary[words.offsets] = (
            ~self.joinable[data[positions - 1], data[positions]],
            True,
        )
        offsets = np.flatnonzero(is_boundary)
        pieces = Lists(data, offsets).to_binary().dictionary_encode()
        ids = self._merge_whole(utf8_bytes(pieces.dictionary)).take(
            pieces.indices.to_numpy()
        )
        return ids.joined(np.searchsorted(offsets, words.offsets))

    def _merge_whole(self, words: Lists) -> Lists:
        is_long = words.lengths > SHORT_WORD_BYTES
        word_indices = parent_indices(words.lengths)
        symbols = self.byte_ids[words.values]
        results = self._merge_in_step(
            symbols[~is_long[word_indices]], word_indices[~is_long[word_indices]]
        )
        for word_idx in np.flatnonzero(is_long):
            ids = self._merge_by_heap(
                symbols[words.offsets[word_idx] : words.offsets[word_idx + 1]]
            )
            results.append((ids, np.full(len(ids), word_idx)))
        ids, word_indices = map(np.concatenate, zip(*results, strict=True))
        return Lists.grouped(ids.astype(np.int32), word_indices, len(words))

    def _merge_in_step(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> list[tuple]:
        results = [(symbols[:0], word_indices[:0])]
        no_merge_rank = len(self.pairs)
        while len(symbols):
            offsets = run_offsets(word_indices)
            ranks = self.pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < no_merge_rank
            is_active = np.repeat(has_merge, np.diff(offsets))
            results.append((symbols[~is_active], word_indices[~is_active]))
            positions = best_merges[has_merge] & 0xFFFFFFFF
            symbols[positions], is_active[positions + 1] = (
                self.merged[ranks[positions]],
                False,
            )
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
        return results

    def _merge_by_heap(self, word: np.ndarray) -> np.ndarray:
        symbols = [*word.tolist(), -1]
        heap = []
        tombstone = -1
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def push_candidate(left: int, right: int) -> None:
            if (pair := symbols[left] << 32 | symbols[right]) in self.pairs:
                heapq.heappush(heap, (self.pairs.get_loc(pair), left, pair))

        for pos in range(len(word) - 1):
            push_candidate(pos, pos + 1)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if symbols[pos] << 32 | symbols[next_pos[pos]] == pair:
                symbols[pos], symbols[next_pos[pos]] = int(self.merged[rank]), tombstone
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos], pos)
                push_candidate(pos, next_pos[pos])
        return np.array([symbol for symbol in symbols if symbol != tombstone])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode id lists to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self.tokens) - 1
        values = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.tokens.to_binary().take(
            np.minimum(values.astype(np.uint64), unknown_id)
        )
        texts = utf8_bytes(tokens).joined(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


def _mark_word_starts(data: np.ndarray, is_hard_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word. Words never cross a hard boundary.

    A word is a contraction, or a run of letters, numbers or other symbols with an optional leading
    space. A whitespace run that precedes such a word has its last character split off.
    """
    classes = byte_classes(data, _build_char_classifier())
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes == _SPACE) & is_word_start[1:] & ~is_hard_boundary[1:]
    )
    is_word_start[last_spaces[data[last_spaces] == 0x20] + 1] = False
    while not (at_char_start := is_character_start(data[last_spaces])).all():
        last_spaces -= ~at_char_start
    is_word_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_hard_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def _build_char_classifier():
    """Build a classifier on the `tokenizers` regex engine, whose Unicode version isn't Python's."""
    markers = {"L": (r"\p{L}", _LETTER), "0": (r"\p{N}", _NUMBER), " ": (r"\s", _SPACE)}
    steps = [
        normalizers.Replace(Regex(pattern), marker)
        for marker, (pattern, _) in markers.items()
    ]
    to_marker = normalizers.Sequence(steps).normalize_str
    return lambda character: markers.get(to_marker(character), (None, _OTHER))[1]


def _require_plain_byte_level(spec: dict, tokenizer_file: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
