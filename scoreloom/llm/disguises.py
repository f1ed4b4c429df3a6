"""Normalise words that were obfuscated to evade a filter, such as '1d10t' or 'stuuupid'."""

import re
import unicodedata
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc

# Shorter words cause too many false positives on harmless codes and names.
MIN_LETTERS = 3

# Map digits and Cyrillic letters to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans("013457", "oieast") | str.maketrans("аеіорсух", "aeiopcyx")
_MIXED_SCRIPT = r"[a-z][0-9\p{Cyrillic}]|[0-9\p{Cyrillic}][a-z]"
_WIDE_OR_MATHEMATICAL = r"[\x{FF10}-\x{FF5A}\x{1D400}-\x{1D7FF}]"
_REPEATED_LETTERS = "|".join(letter * 3 for letter in ascii_lowercase)


def deobfuscate_words(words: pa.Array, known_words: Iterable[str]) -> pa.Array:
    """Replace obfuscated forms of known words with their canonical spelling.

    `words` must be lowercase. A word is a candidate only if it mixes Latin letters with digits
    or Cyrillic, contains fullwidth or mathematical characters, or repeats a letter three times
    in a row, so 'looser' never becomes 'loser'.
    """
    skeleton_to_word = {
        _skeleton(word): word for word in known_words if len(word) >= MIN_LETTERS
    }
    is_candidate = pc.match_substring_regex(
        words, f"{_MIXED_SCRIPT}|{_WIDE_OR_MATHEMATICAL}|{_REPEATED_LETTERS}"
    )
    replacements = [
        skeleton_to_word.get(_skeleton(word), word)
        for word in words.filter(is_candidate).to_pylist()
    ]
    return pc.replace_with_mask(words, is_candidate, pa.array(replacements, words.type))


def _skeleton(word: str) -> str:
    normalised = unicodedata.normalize("NFKC", word).lower().translate(_HOMOGLYPHS)
    return re.sub(r"(.)\1++", r"\1", normalised)
