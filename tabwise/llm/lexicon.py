"""A minimal acyclic transducer from words to token ids, used straight from a memory-mapped file.

States with the same continuations are one state, so words share their endings
as well as their beginnings. Each transition carries how many words sort before
those that it leads to; their sum along a word is the word's number in sorted
order, and the number is its place in the list of outputs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def compiled(outputs: dict[bytes, list[int]]) -> bytes:
    """The transducer for these words, as an Arrow file of one row."""
    words = sorted(w for w in outputs if w)
    states: dict[tuple, int] = {}
    open_path: list[tuple[bool, list]] = [(False, [])]
    before = b""

    def close(depth: int) -> None:
        """Makes the states of ``before`` below ``depth`` final parts of the automaton."""
        while len(open_path) > depth + 1:
            ends, moves = open_path.pop()
            state = states.setdefault((ends, tuple(moves)), len(states))
            open_path[-1][1].append((before[len(open_path) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close(shared)
        open_path.extend((i == len(word), []) for i in range(shared + 1, len(word) + 1))
        before = word
    close(0)
    root = states.setdefault((False, tuple(open_path[0][1])), len(states))

    below: list[int] = []
    labels, targets, skips = [], [], []
    for number, (ends, moves) in enumerate(states):  # a state comes after all that it leads to
        passed = int(ends)
        for label, target in moves:
            labels.append(number << 8 | label)
            targets.append(target)
            skips.append(passed)
            passed += below[target]
        below.append(passed)
    ends = [int(e) for e, _ in states]
    ids = [outputs[w] for w in words]
    row = {"labels": labels, "targets": targets, "skips": skips, "ends": ends, "root": [root],
           "offsets": np.cumsum([0, *map(len, ids)]).tolist(), "ids": [i for one in ids for i in one],
           "longest": [max(map(len, words), default=0)]}
    table = pa.table({k: pa.array([v], pa.list_(pa.int64() if k == "labels" else pa.int32())) for k, v in row.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as file:
        file.write_table(table)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """Looks words up in what ``compiled`` made, or in a file of it; processes on one machine share a file's memory."""

    def __init__(self, source: str | bytes):
        table = pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else source).read_all()
        self._of = {k: table[k].chunk(0).flatten().to_numpy() for k in table.column_names}

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1; all words take their next transition at the same time."""
        t = self._of
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        longest = int(t["longest"][0])
        found = np.where((sizes > 0) & (sizes <= longest), 0, -1)
        if not len(t["labels"]) or not len(words):
            return np.full(len(words), -1)
        text = np.array([w[:longest] for w in words], f"S{longest}").view(np.uint8).reshape(-1, longest)
        state = np.full(len(words), t["root"][0], np.int64)
        for i in range(longest):
            on = np.flatnonzero((found >= 0) & (sizes > i))
            if not len(on):
                break
            known, after, skipped = self.moved(state[on], text[on, i])
            found[on] = np.where(known, found[on] + skipped, -1)
            state[on] = after
        return np.where((found >= 0) & (t["ends"][state] == 1), found, -1)

    @property
    def root(self) -> int:
        return int(self._of["root"][0])

    @property
    def ends(self) -> np.ndarray:
        """1 for each state where a word ends."""
        return self._of["ends"]

    def moved(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each state has a transition for its byte, where it leads, and the words that it skips."""
        label = state.astype(np.int64) << 8 | byte
        at = np.minimum(np.searchsorted(self._of["labels"], label), len(self._of["labels"]) - 1)
        return self._of["labels"][at] == label, self._of["targets"][at], self._of["skips"][at]

    def outputs(self, number: int) -> np.ndarray:
        begin, end = self._of["offsets"][number:number + 2]
        return self._of["ids"][begin:end]
