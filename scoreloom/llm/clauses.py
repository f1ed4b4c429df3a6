"""Split texts into clauses and encode them as symbols of the toxicity grammar."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.arrays import Lists, lengths_to_offsets, concat_ranges
from scoreloom.llm.clause_grammar import CUES, Symbol
from scoreloom.llm.texts import Words, lookup_word_indices

# Vocabulary for each grammar symbol.
GRAMMAR_WORDS = {
    Symbol.VIOLENCE: "kill murder hurt harm beat punch stab shoot strangle destroy torture",
    Symbol.FINAL_VIOLENCE: "töten umbringen erschießen erwürgen verprügeln tuer frapper étrangler "
    "égorger matar golpear apuñalar",
    Symbol.TARGET: "you your yours yourself yourselves he him she her they them du dich dir tu toi "
    "te vous tú usted",
    Symbol.SPEAKER: "i we ich wir je nous yo nosotros",
    Symbol.INTENT: "will ll would shall should must gonna going go want wanna let werde werden "
    "sollte vais allons veux voy vamos quiero",
    Symbol.NEGATION: "not never neither nor nobody hardly cannot nicht kein keine nie pas jamais "
    "no nunca",
    Symbol.ONLY: "only just merely nur seulement solo sólo",
    Symbol.REPORTING: "said says told wrote writes called calls claimed claims quoted reported "
    "shouted alleged according sagte nannte dit selon dijo según",
}
WORD_TO_SYMBOL = {
    word: symbol for symbol, words in GRAMMAR_WORDS.items() for word in words.split()
}

# Clause delimiters, which end the scope of a negation or of reported speech.
CLAUSE_MARKS = ".!?;\n"
CLAUSE_WORDS = ["but", "however", "aber", "sondern", "mais", "pero"]
PAUSE_MARKS = ",:–—"
QUOTATION_MARKS = '"“”»'
APOSTROPHES = "'’"


def extract_cue_clauses(
    words: Words, lowercase_vocab: pa.Array, insult_mask: np.ndarray
) -> tuple[Lists, np.ndarray]:
    """Return the symbols of each clause containing a cue, and each symbol's word index.

    Punctuation symbols get the index of the following word. `lowercase_vocab` is the lowercased
    vocabulary of `words`, and `insult_mask` flags the insults in that vocabulary.
    """

    def is_in(terms: list[str]) -> np.ndarray:
        return (lookup_word_indices(lowercase_vocab, terms) >= 0)[words.ids]

    punctuation = _Punctuation(words)
    grammar_idx = lookup_word_indices(lowercase_vocab, list(WORD_TO_SYMBOL))
    symbols = np.where(insult_mask, Symbol.INSULT, Symbol.WORD)
    symbols = np.where(
        grammar_idx >= 0, np.array([*WORD_TO_SYMBOL.values()])[grammar_idx], symbols
    )[words.ids]
    # Words are split at apostrophes, so the trailing "t" of "don't" carries the negation.
    symbols[punctuation.after_apostrophe & is_in(["t"])] = Symbol.NEGATION

    is_clause_start = np.append(punctuation.after_stop | is_in(CLAUSE_WORDS), True)
    is_clause_start[words.offsets] = True
    bounds = np.flatnonzero(is_clause_start)
    cue_clauses = np.unique(
        np.searchsorted(bounds, np.flatnonzero(np.isin(symbols, CUES)), "right")
    )
    lengths = bounds[cue_clauses] - bounds[cue_clauses - 1]
    word_idx = concat_ranges(bounds[cue_clauses - 1], lengths)

    after_quote = punctuation.after_quotation[word_idx]
    has_marker = (after_quote | punctuation.after_pause[word_idx]) & ~is_clause_start[
        word_idx
    ]
    symbol_word_idx = word_idx.repeat(1 + has_marker)
    symbol_offsets = lengths_to_offsets(1 + has_marker)
    encoded = symbols[symbol_word_idx]
    encoded[symbol_offsets[:-1][has_marker]] = np.where(
        after_quote[has_marker], Symbol.UNQUOTE, Symbol.PAUSE
    )
    return Lists(encoded, symbol_offsets[lengths_to_offsets(lengths)]), symbol_word_idx


class _Punctuation:
    """Boolean masks describing the punctuation between each word and the previous one."""

    def __init__(self, words: Words):
        runs = Words(words.texts, ~words.inside & (words.texts.values != 0x20))
        next_word = np.searchsorted(words.starts, runs.starts)
        adjacent_to_next = np.append(words.starts, -1)[next_word] == runs.ends

        def contains_any(chars: str) -> np.ndarray:
            matches = pc.match_substring_regex(runs.vocabulary, f"[{chars}]")
            return matches.to_numpy(zero_copy_only=False)[runs.ids]

        def flag_next_words(run_mask: np.ndarray) -> np.ndarray:
            return (
                np.bincount(next_word[run_mask], minlength=len(words))[: len(words)] > 0
            )

        # A terminator next to a closing quote must not split the quotation from its attribution.
        is_closing_quote = (
            contains_any(QUOTATION_MARKS) & ~adjacent_to_next & ~contains_any("\n")
        )
        self.after_quotation = flag_next_words(is_closing_quote)
        self.after_stop = flag_next_words(
            contains_any(CLAUSE_MARKS) & ~is_closing_quote
        )
        self.after_pause = flag_next_words(contains_any(PAUSE_MARKS))
        self.after_apostrophe = flag_next_words(
            contains_any(APOSTROPHES) & adjacent_to_next
        )
