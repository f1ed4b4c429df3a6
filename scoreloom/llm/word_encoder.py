"""Text encoding with the tokenizers library, deduplicating words when token ids are unaffected."""

import re
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scoreloom.llm.arrays import Lists, lengths_to_offsets
from scoreloom.llm.byte_bpe import byte_alphabet
from scoreloom.llm.texts import Words, lookup_word_indices, utf8_bytes

REMEMBERED_PIECES = 2**19

# A plain word is Latin-1 letters followed by punctuation not used in contractions or special tokens.
_SIGNS = '!"#$%&()*+,./:;?'
_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]*$"
_PROBE = "Ab  Éß.,\n\tc?! d"
_PROBE_PIECES = ["ab", "éß", ".,", "c", "?!", "d"]


class WordEncoder:
    """Encode texts to token ids, without special tokens, truncation or padding.

    A lowercasing tokenizer with an end-of-word suffix discards whitespace, so words can be encoded
    independently. Each plain word is split into two pieces, letters and punctuation, which are
    passed directly to the tokenizer's model and cached. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._splits_into_plain_words()
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = _pack_lists([])
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> Lists:
        if not self._by_word:
            return self._encode_whole(texts)
        words = Words.between_spaces(texts)
        return (
            self._encode_words(words.vocabulary).take(words.ids).joined(words.offsets)
        )

    def _splits_into_plain_words(self) -> bool:
        tokenizer = self._tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not (
            getattr(tokenizer.model, "end_of_word_suffix", None)
            and tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer is not None
            and all(re.fullmatch(r"<\S+>", token) for token in added_tokens)
        ):
            return False
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(_PROBE)
        )
        return [piece for piece, _ in pre_tokens] == _to_byte_alphabet(
            pa.array(_PROBE_PIECES)
        ).tolist()

    def _encode_whole(self, texts: pa.Array) -> Lists:
        encode = self._tokenizer.encode
        return _pack_lists(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        )

    def _encode_words(self, words: pa.Array) -> Lists:
        stems = pc.ascii_rtrim(words, _SIGNS)
        word_bytes = utf8_bytes(words)
        is_plain = pc.match_substring_regex(stems, _LETTERS).to_numpy(
            zero_copy_only=False
        )
        piece_offsets = word_bytes.offsets.repeat(2)[:-1]
        piece_offsets[1::2] += utf8_bytes(stems).lengths
        split_words = (
            Lists(word_bytes.values, piece_offsets).to_binary().view(pa.large_string())
        )
        pieces = pc.utf8_lower(
            split_words.filter(is_plain.repeat(2))
        ).dictionary_encode()

        cached_ids, cache_indices = self._encode_pieces(pieces.dictionary)
        plain_ids = cached_ids.take(cache_indices[pieces.indices.to_numpy()])
        plain_ids = Lists(plain_ids.values, plain_ids.offsets[::2])
        word_indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return (plain_ids + self._encode_whole(words.filter(~is_plain))).take(
            word_indices
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[Lists, np.ndarray]:
        """Return the token ids of all cached and new pieces, and each input's index into them."""
        cache_indices = lookup_word_indices(pieces, self._pieces)
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        ids, lengths, get_id = [], [], attrgetter("id")
        for tokens in map(
            self._tokenizer.model.tokenize, _to_byte_alphabet(new_pieces)
        ):
            ids += map(get_id, tokens)
            lengths.append(len(tokens))
        cached_ids = self._piece_ids + Lists(
            np.array(ids, np.uint32), lengths_to_offsets(lengths)
        )
        self._pieces, self._piece_ids = (
            pa.concat_arrays([self._pieces, new_pieces]),
            cached_ids,
        )
        self._uses = np.pad(self._uses, (0, len(new_pieces)))
        self._uses[cache_indices] += 1
        if len(cached_ids) > REMEMBERED_PIECES:
            self._forget_rare_pieces()
        return cached_ids, cache_indices

    def _forget_rare_pieces(self) -> None:
        """Evict the least frequently used pieces until the cache is at half capacity.

        The remaining usage counts are halved so that the cache adapts to the corpus.
        """
        top_indices = np.sort(np.argsort(-self._uses)[: REMEMBERED_PIECES // 2])
        self._pieces, self._piece_ids = self._pieces.take(
            top_indices
        ), self._piece_ids.take(top_indices)
        self._uses = self._uses[top_indices] / 2


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """Return one shared encoder per Python worker, so that tasks reuse its piece cache."""
    return WordEncoder(tokenizer_json)


def _pack_lists(lists: list[list[int]]) -> Lists:
    return Lists(
        np.fromiter(chain.from_iterable(lists), np.uint32),
        lengths_to_offsets([*map(len, lists)]),
    )


def _to_byte_alphabet(pieces: pa.Array) -> np.ndarray:
    """Convert pieces to the alphabet used by byte-level models."""
    piece_bytes = utf8_bytes(pieces)
    encoded = utf8_bytes(pa.array(byte_alphabet()).take(piece_bytes.values)).joined(
        piece_bytes.offsets
    )
    return encoded.to_binary().view(pa.large_string()).to_numpy(zero_copy_only=False)
