"""A minimal acyclic finite-state transducer from words to token ids, in one memory-mappable file.

Token ids are emitted on the earliest arc that determines them. Words with a common suffix then
usually have the same remaining output, so they share suffix states as well as prefix states.
"""

from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np

from scoreloom.llm.arrays import Lists, lengths_to_offsets

_END_OF_WORD = 256
_NUM_LABELS = 257
_NUM_HEADER_FIELDS = 3


@dataclass(frozen=True)
class Transducer:
    """Arc `i` leaves state `arcs[i] // 257` on label `arcs[i] % 257`; `arcs` is sorted."""

    root: int
    arcs: np.ndarray
    targets: np.ndarray
    outputs: Lists

    @classmethod
    def compile(cls, lexicon: dict[bytes, tuple[int, ...]]) -> "Transducer":
        """Build states bottom-up, reusing any state that has the same arcs, outputs and targets."""
        states = {(): 0}

        def build_state(words: list[bytes], depth: int, num_emitted: int) -> int:
            arcs = []
            for byte, group in groupby(words, lambda word: word[depth : depth + 1]):
                group = list(group)
                output_prefix = commonprefix([lexicon[word] for word in group])
                target = (
                    build_state(group, depth + 1, len(output_prefix)) if byte else 0
                )
                arcs.append(
                    (
                        byte[0] if byte else _END_OF_WORD,
                        output_prefix[num_emitted:],
                        target,
                    )
                )
            return states.setdefault(tuple(sorted(arcs)), len(states))

        root = build_state(sorted(lexicon), 0, 0)
        arcs = [(state, *arc) for outgoing, state in states.items() for arc in outgoing]
        return cls(
            root,
            np.array(
                [state * _NUM_LABELS + label for state, label, _, _ in arcs], np.int64
            ),
            np.array([target for *_, target in arcs], np.int32),
            Lists(
                np.array(
                    [token for _, _, output, _ in arcs for token in output], np.int32
                ),
                lengths_to_offsets(
                    np.array([len(output) for _, _, output, _ in arcs], np.int64)
                ),
            ),
        )

    def to_bytes(self) -> bytes:
        header = np.array(
            [self.root, len(self.arcs), len(self.outputs.values)], np.int64
        )
        parts = (
            header,
            self.arcs,
            self.outputs.offsets,
            self.targets,
            self.outputs.values,
        )
        return b"".join(part.tobytes() for part in parts)

    @classmethod
    def memory_map(cls, path: str) -> "Transducer":
        """Memory-map a serialised transducer so that all workers on a host share its pages."""
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        root, arc_count, id_count = (
            buffer[: 8 * _NUM_HEADER_FIELDS].view(np.int64).tolist()
        )
        sizes = [
            8 * _NUM_HEADER_FIELDS,
            8 * arc_count,
            8 * arc_count + 8,
            4 * arc_count,
            4 * id_count,
        ]
        _, arcs, offsets, targets, ids = np.split(buffer, np.cumsum(sizes)[:-1])
        outputs = Lists(ids.view(np.int32), offsets.view(np.int64))
        return cls(root, arcs.view(np.int64), targets.view(np.int32), outputs)

    def translate(self, words: Lists) -> tuple[np.ndarray, Lists]:
        """Return a mask of accepted words and their token ids, using one vectorised traversal."""
        lengths = words.lengths
        accepted = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self.arcs) else 0)
        states = np.full(len(active), self.root)
        word_idx = [active[:0]]
        output_arcs = [active[:0]]
        depth = 0
        while len(active):
            at_end = lengths[active] == depth
            next_bytes = words.values.take(words.offsets[active] + depth, mode="clip")
            arc_keys = states * _NUM_LABELS + np.where(
                at_end, _END_OF_WORD, next_bytes.astype(np.int64)
            )
            arcs = np.minimum(np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1)
            has_arc = self.arcs[arcs] == arc_keys
            accepted[active[has_arc & at_end]] = True
            has_output = has_arc & (
                self.outputs.offsets[arcs] < self.outputs.offsets[arcs + 1]
            )
            word_idx.append(active[has_output])
            output_arcs.append(arcs[has_output])
            still_active = has_arc & ~at_end
            active = active[still_active]
            states = self.targets[arcs[still_active]].astype(np.int64)
            depth += 1
        word_idx = np.concatenate(word_idx)
        output_arcs = np.concatenate(output_arcs)
        paths = Lists.grouped(
            output_arcs[accepted[word_idx]], word_idx[accepted[word_idx]], len(words)
        )
        return accepted, self.outputs.take(paths.values).joined(paths.offsets)
