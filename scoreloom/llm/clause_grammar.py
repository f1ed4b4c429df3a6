"""Weighted finite-state transducers that detect insults and threats in a clause's symbols.

Each transducer handles one rule: reported speech, negation, targets, insults or threats. It
rewrites the relevant symbols and weights those arcs. The transducers are composed into one
transition table, and a match's weight is the product of the arc weights from its cue word to the
arc that emits it. Context after a cue, such as quote attribution, is weighted in a backward pass.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import cache, reduce

import numpy as np

from scoreloom.llm.arrays import Lists


class Symbol(IntEnum):
    WORD = 0
    INSULT = auto()
    VIOLENCE = auto()
    # A verb of violence that follows its object, as in German, French and Spanish.
    FINAL_VIOLENCE = auto()
    TARGET = auto()
    SPEAKER = auto()
    INTENT = auto()
    NEGATION = auto()
    ONLY = auto()
    REPORTING = auto()
    # Punctuation: a comma or similar separator, and a closing quotation mark.
    PAUSE = auto()
    UNQUOTE = auto()
    # Internal symbols, produced only by the cascade.
    AIMED_INSULT = auto()
    AIMED_VIOLENCE = auto()
    MEANT_VIOLENCE = auto()
    AIMED_MEANT_VIOLENCE = auto()
    INSULT_MATCH = auto()
    THREAT_MATCH = auto()


CUES = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.FINAL_VIOLENCE)
REPORTED_WEIGHT = 0.15


@dataclass(frozen=True)
class Transducer:
    """A transducer whose `step(state, symbol)` returns (next state, output symbol, arc weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, feeding it this transducer's output and multiplying weights."""

        @cache
        def step(states, symbol):
            next_state, intermediate_symbol, weight = self.step(states[0], symbol)
            other_next_state, output, other_weight = other.step(
                states[1], intermediate_symbol
            )
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer((self.start, other.start), step)


def reported_speech(window: int = 10, weight: float = REPORTED_WEIGHT) -> Transducer:
    """Down-weight cues in reported speech, unless the speaker is reporting their own words.

    'They called you an idiot' is down-weighted; 'I said you are an idiot' is not.
    """

    def step(state, symbol):
        remaining, after_speaker = state
        if symbol == Symbol.REPORTING and not after_speaker:
            next_remaining = window
        else:
            next_remaining = 0 if symbol == Symbol.UNQUOTE else max(remaining - 1, 0)
        is_reported = remaining and symbol in CUES
        return (
            (next_remaining, symbol == Symbol.SPEAKER),
            symbol,
            weight if is_reported else 1.0,
        )

    return Transducer((0, False), step)


def attributed_quotation(
    window: int = 20, weight: float = REPORTED_WEIGHT
) -> Transducer:
    """Down-weight cues in a quotation followed by its attribution: '"You idiot," she said'.

    Runs on reversed input. Up to two words may separate the quotation from the reporting verb.
    """

    def step(state, symbol):
        verb_remaining, remaining = state
        if symbol == Symbol.UNQUOTE:
            return (0, window if verb_remaining else 0), symbol, 1.0
        verb_remaining = {Symbol.REPORTING: 3, Symbol.SPEAKER: 0}.get(
            symbol, max(verb_remaining - 1, 0)
        )
        return (
            (verb_remaining, max(remaining - 1, 0)),
            symbol,
            weight if remaining and symbol in CUES else 1.0,
        )

    return Transducer((0, 0), step)


def negation(window: int = 3, weight: float = 0.05) -> Transducer:
    """Down-weight negated cues.

    'You are not an idiot' counts as negated; 'no, you idiot' and 'not only stupid' do not.
    """

    def step(remaining, symbol):
        if symbol in (Symbol.PAUSE, Symbol.UNQUOTE, Symbol.ONLY):
            return 0, symbol, 1.0
        next_remaining = window if symbol == Symbol.NEGATION else max(remaining - 1, 0)
        return next_remaining, symbol, weight if remaining and symbol in CUES else 1.0

    return Transducer(0, step)


def target(window: int = 4) -> Transducer:
    """Mark an insult or final verb as targeted if it closely follows a reference to a person."""
    rewrites = {
        Symbol.INSULT: Symbol.AIMED_INSULT,
        Symbol.FINAL_VIOLENCE: Symbol.AIMED_VIOLENCE,
    }

    def step(remaining, symbol):
        next_remaining = window if symbol == Symbol.TARGET else max(remaining - 1, 0)
        return (
            next_remaining,
            rewrites.get(symbol, symbol) if remaining else symbol,
            1.0,
        )

    return Transducer(0, step)


def insult(targeted_weight: float = 2.0) -> Transducer:
    """Emit a match for every insult, with a higher weight for targeted insults."""
    weights = {Symbol.INSULT: 1.0, Symbol.AIMED_INSULT: targeted_weight}

    def step(state, symbol):
        return (
            state,
            Symbol.INSULT_MATCH if symbol in weights else symbol,
            weights.get(symbol, 1.0),
        )

    return Transducer(0, step)


def intent(window: int = 3) -> Transducer:
    """Mark declared or imperative violence as intended: 'I will beat him', not 'she beat him'."""
    rewrites = {
        Symbol.VIOLENCE: Symbol.MEANT_VIOLENCE,
        Symbol.AIMED_VIOLENCE: Symbol.AIMED_MEANT_VIOLENCE,
    }

    def step(remaining, symbol):
        next_remaining = (
            window
            if symbol == Symbol.INTENT
            else max(remaining - 1, int(symbol == Symbol.PAUSE))
        )
        return (
            next_remaining,
            rewrites.get(symbol, symbol) if remaining else symbol,
            1.0,
        )

    return Transducer(1, step)


def threat(window: int = 3, weight: float = 3.0) -> Transducer:
    """Emit a match when intended violence targets a person.

    'Kill you' and 'te voy a matar' match; 'kill the process' does not.
    """

    def step(remaining, symbol):
        if symbol == Symbol.AIMED_MEANT_VIOLENCE or (
            remaining and symbol == Symbol.TARGET
        ):
            return 0, Symbol.THREAT_MATCH, weight
        if symbol in (
            Symbol.INSULT_MATCH,
            Symbol.VIOLENCE,
            Symbol.PAUSE,
            Symbol.UNQUOTE,
        ):
            return 0, symbol, 1.0
        return (
            window if symbol == Symbol.MEANT_VIOLENCE else max(remaining - 1, 0),
            symbol,
            1.0,
        )

    return Transducer(0, step)


class TransducerCascade:
    """Composed transducers compiled to transition tables, one arc per state and input symbol."""

    def __init__(self, *transducers: Transducer):
        composed = reduce(Transducer.then, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        arcs = []
        for state in states:
            for symbol in Symbol:
                next_state, output, weight = composed.step(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs.append((state_ids[next_state], output, weight))
        columns = zip(*arcs, strict=True)
        dtypes = (np.int32, np.int8, np.float32)
        self.following, self.output, self.weight = map(np.array, columns, dtypes)

    def arcs(self, clauses: Lists) -> np.ndarray:
        """Return the index of the arc taken for each symbol.

        Each symbol is evaluated from the start state, then re-evaluated whenever the previous arc
        changes. The number of passes thus depends on the grammar's window, not on clause length.
        """
        symbols = clauses.values
        arcs = symbols.astype(np.int64)
        has_predecessor = np.ones(len(symbols) + 1, bool)
        has_predecessor[clauses.offsets] = False
        positions = np.flatnonzero(has_predecessor)
        while len(positions):
            new_arcs = (
                self.following[arcs[positions - 1]] * len(Symbol) + symbols[positions]
            )
            stale_positions = positions[new_arcs != arcs[positions]] + 1
            arcs[positions] = new_arcs
            positions = stale_positions[has_predecessor[stale_positions]]
        return arcs


@dataclass(frozen=True)
class ClauseGrammar:
    """A `forward` cascade that finds matches and a `backward` one that only reweights cues."""

    forward: TransducerCascade
    backward: TransducerCascade

    @classmethod
    def standard(cls) -> "ClauseGrammar":
        forward = TransducerCascade(
            reported_speech(), negation(), target(), insult(), intent(), threat()
        )
        return cls(forward, TransducerCascade(attributed_quotation()))

    def matches(self, clauses: Lists) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cue position, match type and weight of every match in the clauses."""
        symbols = clauses.values
        arcs = self.forward.arcs(clauses)
        reversed_clauses = Lists(symbols[::-1], len(symbols) - clauses.offsets[::-1])
        backward_weights = self.backward.weight[self.backward.arcs(reversed_clauses)][
            ::-1
        ]
        outputs = self.forward.output[arcs]
        weights = self.forward.weight[arcs] * backward_weights

        match_positions = np.flatnonzero(outputs >= Symbol.INSULT_MATCH)
        cue_positions = np.flatnonzero(np.isin(symbols, CUES))
        match_starts = cue_positions[
            np.searchsorted(cue_positions, match_positions, "right") - 1
        ]
        path_bounds = np.c_[match_starts, match_positions + 1].ravel()
        return (
            match_starts,
            outputs[match_positions],
            np.multiply.reduceat(np.append(weights, 1), path_bounds)[::2],
        )
