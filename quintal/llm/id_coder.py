"""A context-mixing coder for blocks of token ids.

Three models predict the next id. Orders two and one remember which id came last
after the two ids, or the one id, before it, and how often in a row that was
right; order zero counts the ids themselves. Their predictions are mixed with
weights learned while coding: for each confidence of the two memories, how often
each model was the one to tell the next id.

A block is cut into lanes that are coded side by side, one step of all lanes at a
time. The lanes share the models, so each learns from all, and share one stream
of words. Every block starts from the same state and is read alone. All
arithmetic is on integers and no result depends on the order of the lanes'
updates: blocks can be read on any machine.
"""

from __future__ import annotations

import numpy as np

from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

MOST_BITS = 32
LANE_IDS = 128
SCALE = 22               # chances are parts of 2**SCALE
LOWEST = 1 << 31         # lane states stay between this and 2**63
WORD = 32
LOW_WORD = (1 << WORD) - 1
CELLS = 16               # bits of a place in a memory; both memories fit a core's cache
EXACT_BITS = 11          # ids of more bits are counted by their leading bits
GROUPS = (MOST_BITS - EXACT_BITS + 2) << (EXACT_BITS - 1)
ALL = slice(None)


class _Writer:
    """Notes the coding steps; states are computed backwards, as they are read last in, first out."""

    def __init__(self, lanes: int):
        self.state = np.full(lanes, LOWEST, np.int64)
        self.steps: list[tuple] = []

    def code(self, lanes: np.ndarray | slice, start: np.ndarray, size: np.ndarray | int, bits: np.ndarray | int) -> None:
        """Code the parts of 2**bits from ``start`` on, ``size`` of them, in each lane."""
        self.steps.append((lanes, start, size, bits))

    def finish(self) -> bytes:
        words = []
        for lanes, start, size, bits in reversed(self.steps):
            state = self.state[lanes]
            full = np.flatnonzero((state >> (63 - bits)) >= size)
            words.append((state[full] & LOW_WORD).astype("<u4"))
            state[full] >>= WORD
            times = state // size
            self.state[lanes] = (times << bits) + (state - times * size) + start
        return b"".join([self.state.astype("<i8").tobytes(), *(w.tobytes() for w in reversed(words))])


class _Reader:
    """Takes back what a writer coded, step by step."""

    def __init__(self, lanes: int, payload: bytes):
        self.state = np.frombuffer(payload, "<i8", lanes).astype(np.int64)
        self.words = np.frombuffer(payload, "<u4", offset=8 * lanes).astype(np.int64)
        self.next = 0

    def part(self, lanes: np.ndarray | slice, bits: np.ndarray | int) -> np.ndarray:
        """The part of 2**bits that was coded in each lane."""
        return self.state[lanes] & ((1 << bits) - 1)

    def code(self, lanes: np.ndarray | slice, start: np.ndarray, size: np.ndarray | int, bits: np.ndarray | int) -> None:
        state = self.state[lanes]
        state = (state >> bits) * size + (state & ((1 << bits) - 1)) - start
        short = np.flatnonzero(state < LOWEST)
        end = self.next + len(short)
        state[short] = state[short] << WORD | self.words[self.next:end]
        self.state[lanes], self.next = state, end


class _Memory:
    """The id that came last after each context, with the confidence in it (0: none yet, to 3)."""

    def __init__(self):
        self.cells = np.zeros(1 << CELLS, np.int64)

    def recall(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.at = (context * 0x9E3779B1 >> 16) & ((1 << CELLS) - 1)
        found = self.cells[self.at]
        self.told, self.sure = found & LOW_WORD, found >> WORD & 3
        return self.told, self.sure

    def learn(self, ids: np.ndarray, step: int) -> None:
        """Of lanes with the same context the surest counts, then the largest id."""
        sure = np.where(self.told == ids, np.minimum(self.sure + 1, 3), 1)
        np.maximum.at(self.cells, self.at, ids | sure << WORD | (step + 1) << (WORD + 2))


class _Shares:
    """Distributions over some symbols, from their counts so far."""

    def __init__(self, rows: int, symbols: int, fade: int):
        self.counts = np.ones(rows * symbols, np.int64)
        self.rows, self.symbols, self.fade = rows, symbols, fade
        self.refresh()

    def refresh(self) -> None:
        """No share ever reaches zero. Old counts fade by 1 in 2**fade."""
        sums = np.cumsum(self.counts.reshape(self.rows, -1), axis=1)
        ends = sums * ((1 << SCALE) - self.symbols) // sums[:, -1:] + np.arange(1, self.symbols + 1)
        self.starts = np.concatenate((np.zeros((self.rows, 1), np.int64), ends[:, :-1]), axis=1).reshape(-1)
        self.sizes = ends.reshape(-1) - self.starts
        self.counts -= self.counts >> self.fade


def _run(coder: _Writer | _Reader, ids: np.ndarray, reading: bool) -> None:
    """Code ``ids`` (steps x lanes), or fill them in."""
    lanes = ids.shape[1]
    pair, single = _Memory(), _Memory()
    weights, groups = _Shares(32, 3, 3), _Shares(1, GROUPS, 62)
    before, earlier = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    for step in range(len(ids)):
        told_2, sure_2 = pair.recall(before * 0x2545F + earlier)
        told_1, sure_1 = single.recall(before)
        row = (sure_2 << 3 | sure_1 << 1 | (told_1 == told_2)) * 3
        if reading:
            part = coder.part(ALL, SCALE)
            which = (part >= weights.starts[row + 1]).astype(np.int64) + (part >= weights.starts[row + 2])
            now = np.where(which == 0, told_2, told_1)
        else:
            now = ids[step]
            which = np.where(now == told_2, 0, np.where(now == told_1, 1, 2))
        row += which
        coder.code(ALL, weights.starts[row], weights.sizes[row], SCALE)
        weights.counts += np.bincount(row, minlength=len(weights.counts)) << 4

        new = np.flatnonzero(which == 2)
        if len(new):
            if reading:
                group = np.searchsorted(groups.starts, coder.part(new, SCALE), side="right") - 1
            else:
                cut = np.maximum(np.frexp(now[new].astype(np.float64))[1].astype(np.int64) - EXACT_BITS, 0)
                group = (cut << (EXACT_BITS - 1)) + (now[new] >> cut)
            coder.code(new, groups.starts[group], groups.sizes[group], SCALE)
            np.add.at(groups.counts, group, 16)
            cut = np.maximum((group >> (EXACT_BITS - 1)) - 1, 0)
            if reading:
                now[new] = (group - (cut << (EXACT_BITS - 1))) << cut
            long = np.flatnonzero(cut)
            if len(long):
                at, bits = new[long], cut[long]
                if reading:
                    rest = coder.part(at, bits)
                    now[at] += rest
                else:
                    rest = now[at] & ((1 << bits) - 1)
                coder.code(at, rest, 1, bits)
        if reading:
            ids[step] = now
        pair.learn(now, step)
        single.learn(now, step)
        if step < 8 or step % 8 == 0:
            weights.refresh()
            groups.refresh()
        earlier, before = before, now


def _shape(length: int) -> tuple[int, int]:
    """Steps and lanes of a block."""
    lanes = -(-length // LANE_IDS)
    return -(-length // lanes), lanes


def encode_blocks(ids: np.ndarray, block: int) -> list[bytes]:
    """Code ids of up to 32 bits in blocks of ``block``; the last may be shorter."""
    if len(ids) and (int(ids.min()) < 0 or int(ids.max()) >> MOST_BITS):
        raise ValueError("token ids have to be between 0 and 2**32 - 1")
    out = []
    for start in range(0, len(ids), block):
        part = ids[start:start + block]
        steps, lanes = _shape(len(part))
        padded = np.zeros(steps * lanes, np.int64)
        padded[:len(part)] = part
        coder = _Writer(lanes)
        _run(coder, np.ascontiguousarray(padded.reshape(lanes, steps).T), reading=False)
        out.append(coder.finish())
    return out


def decode_blocks(payloads: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """The ids of blocks, one after the other."""
    out = [np.zeros(0, np.int64)]
    for payload, length in zip(payloads, np.asarray(lengths).tolist(), strict=True):
        steps, lanes = _shape(length)
        ids = np.zeros((steps, lanes), np.int64)
        _run(_Reader(lanes, payload), ids, reading=True)
        out.append(ids.T.reshape(-1)[:length])
    return np.concatenate(out)
