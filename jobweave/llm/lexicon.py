"""A memory-mapped, minimal acyclic finite-state transducer (FST) from words to token ids.

Each arc consumes one byte and emits zero or more ids. Ids are emitted as soon as the input prefix
determines them, so equivalent trailing states can be merged and words share suffixes as well as
prefixes (Mihov and Maurel, 2001).

The file consists of 32-bit integers: the start state, the number of arcs, the sorted arc keys
(state * 256 + byte), the target states, the output offsets, and the outputs.
"""

from collections.abc import Iterable, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from jobweave.llm.blocks import flatten_bytes, concat_lists, lengths_to_offsets

# Appended to every word. UTF-8 never uses this byte, so no word is a prefix of another.
_TERMINATOR = 0xFF
_SENTINEL_KEY = 2**31 - 1


def compile_lexicon(entries: Iterable[tuple[str, Sequence[int]]]) -> bytes:
    """Compile (word, token ids) pairs into the lexicon file format. Words must be unique."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(words, lambda entry: entry[0][depth]):
            group = list(group)
            id_prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = (
                0
                if byte == _TERMINATOR
                else build_state(group, depth + 1, len(id_prefix))
            )
            arcs.append((byte, target, id_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    terminated = sorted(
        (word.encode() + bytes([_TERMINATOR]), tuple(ids)) for word, ids in entries
    )
    start_state = build_state(terminated, 0, 0)
    keys = [state * 256 + byte for arcs, state in states.items() for byte, _, _ in arcs]
    _, targets, outputs = zip(*chain.from_iterable(states), (_TERMINATOR, 0, ()))
    sections = (
        [start_state, len(targets)],
        [*keys, _SENTINEL_KEY],
        targets,
        lengths_to_offsets([len(output) for output in outputs]),
        list(chain.from_iterable(outputs)),
    )
    return b"".join(np.array(section, "<i4").tobytes() for section in sections)


class Lexicon:
    """A lexicon file, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, "<i4", mode="r"))
        self._start, num_arcs = content[:2].tolist()
        sections = np.split(content[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self._keys, self._targets, offsets, outputs = sections
        self._outputs = pa.ListArray.from_arrays(offsets, outputs)

    @property
    def state_count(self) -> int:
        return self._start + 1

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids.

        Traversal is vectorized: all words advance one byte per iteration.
        """
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[1:], _TERMINATOR)
        lengths = np.diff(offsets) + 1
        is_known = np.zeros(len(words), bool)
        arc_path = np.zeros(len(data), np.int32)
        active = np.arange(len(words))
        pos = lengths_to_offsets(lengths)[:-1]
        states = np.full(len(words), self._start, np.int32)
        while len(active):
            current_bytes = data[pos]
            keys = states * 256 + current_bytes
            arc_path[pos] = arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            is_known[active[has_arc & (current_bytes == _TERMINATOR)]] = True
            has_next = has_arc & (current_bytes != _TERMINATOR)
            active = active[has_next]
            pos = pos[has_next] + 1
            states = self._targets[arcs[has_next]]
        outputs = self._outputs.take(arc_path[np.repeat(is_known, lengths)])
        return is_known, concat_lists(outputs, lengths_to_offsets(lengths[is_known]))
