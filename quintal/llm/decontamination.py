"""Benchmark passages in documents, found with shared character q-grams.

If a passage of length m stands in a text with at most k edits, the two share at
least m - q + 1 - kq q-grams, and these lie on neighbouring diagonals (place in
the text less place in the passage). So q-grams are counted in overlapping bands
of diagonals; bands that reach the bound are aligned with the passage, and only
those within the edit budget count.

Texts are compared by their letters and digits alone, with A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.llm.text_arrays import slices, text_bytes
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

Q = 8
PROBE_BYTES = 160
EDITS = 0.08
BLOCK_BYTES = 16 << 20
ALIGNED_AT_ONCE = 2048
HITS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def _plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that count, in lower case, and their places in ``data``."""
    table = np.arange(256, dtype=np.uint8)
    table[[b for b in range(128) if not chr(b).isalnum()]] = 0
    table[65:91] += 32
    folded = table[data]
    at = np.flatnonzero(folded)
    return folded[at], at


def _grams(plain: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one 64-bit number."""
    out = plain.astype(np.uint64)
    for shift in (1, 2, 4):
        out = out[:-shift] | (out[shift:] << np.uint64(8 * shift))
    return out


@dataclass
class Probes:
    """Passages of at most ``PROBE_BYTES``, cut from the benchmark items with half of each overlapping the next."""

    items: np.ndarray
    texts: list[bytes]
    edits: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray   # sorted
    probe: np.ndarray   # of each gram
    place: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Probes:
        ids, texts = [], []
        for item, text in items:
            plain = _plain(np.frombuffer(text.encode(), np.uint8))[0]
            last = max(0, len(plain) - PROBE_BYTES)
            for start in sorted({*range(0, last, PROBE_BYTES // 2), last}):
                ids.append(item)
                texts.append(plain[start:start + PROBE_BYTES].tobytes())
        long = [k for k, t in enumerate(texts) if len(t) >= 3 * Q]  # shorter ones stand in many clean texts
        ids, texts = [ids[k] for k in long], [texts[k] for k in long]
        sizes = np.array([len(t) for t in texts], int)
        edits = np.minimum((EDITS * sizes).astype(int), (sizes - Q) // Q - 1)
        grams = [_grams(np.frombuffer(t, np.uint8)) for t in texts] or [np.zeros(0, np.uint64)]
        every, sizes_g = np.concatenate(grams), [len(g) for g in grams]
        order = np.argsort(every, kind="stable")
        found = cls(np.array(ids, np.int64), texts, edits, sizes - Q + 1 - edits * Q, every[order],
                    np.repeat(np.arange(len(grams)), sizes_g)[order],
                    np.concatenate([np.arange(n) for n in sizes_g])[order], np.zeros(1 << 22, bool))
        found.filter[cls.cell(found.grams)] = True
        return found

    @staticmethod
    def cell(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def search(self, data: np.ndarray) -> list[dict]:
        """Hits in one text: item, place in bytes, and edits of its best probe."""
        plain, at = _plain(data)
        if len(plain) < Q or not self.texts:
            return []
        grams = _grams(plain)
        here = np.flatnonzero(self.filter[self.cell(grams)])
        low = np.searchsorted(self.grams, grams[here], side="left")
        n = np.searchsorted(self.grams, grams[here], side="right") - low
        if n.sum() < self.bounds.min():
            return []
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        probe = self.probe[entry]
        width = self.edits[probe] + 1
        band = (np.repeat(here, n) - self.place[entry] + PROBE_BYTES) // width
        keys = np.concatenate((probe * (1 << 40) + band, probe * (1 << 40) + band - 1))
        keys, counts = np.unique(keys, return_counts=True)
        keys = keys[counts >= self.bounds[keys >> 40]]
        best: dict[int, tuple[int, int, int]] = {}
        text = plain.tobytes() if len(keys) else b""
        for part in np.split(keys, range(ALIGNED_AT_ONCE, len(keys), ALIGNED_AT_ONCE)):
            probes = part >> 40
            most = self.edits[probes]
            starts = np.maximum(0, (part & ((1 << 40) - 1)) * (most + 1) - PROBE_BYTES - most).tolist()
            passages = [self.texts[k] for k in probes.tolist()]
            regions = [text[start:start + len(passage) + 4 * edits + 2]
                       for start, passage, edits in zip(starts, passages, most.tolist(), strict=True)]
            for k, start, found in zip(probes.tolist(), starts, align(passages, regions, most), strict=True):
                if found:
                    item, (cost, low_at, high_at) = int(self.items[k]), found
                    low_at, high_at = int(at[start + low_at]), int(at[start + high_at - 1]) + 1
                    old = best.get(item)
                    best[item] = ((cost, low_at, high_at) if old is None else
                                  (min(cost, old[0]), min(low_at, old[1]), max(high_at, old[2])))
        return [{"item_id": i, "start": a, "end": b, "edits": c} for i, (c, a, b) in sorted(best.items())]


def align(passages: list[bytes], regions: list[bytes], most: np.ndarray) -> list[tuple[int, int, int] | None]:
    """For each pair the fewest edits that turn the passage into a part of the region, with that part's place.

    None where that takes more than ``most`` edits. A region is as wide as its band of
    diagonals, so each row of a pair's table spans the region's slack rather than a
    whole text. The tables of all pairs grow row by row together, and a pair leaves as
    soon as its whole row is beyond ``most``: texts that repeat an opening that many
    passages share need many alignments, nearly all of which end soon.
    """
    exact = [region.find(passage) for passage, region in zip(passages, regions, strict=True)]
    found = [(0, e, e + len(p)) if e >= 0 else None for e, p in zip(exact, passages, strict=True)]
    pair = np.flatnonzero(np.array(exact, int) < 0)
    if not len(pair):
        return found
    size, width = (np.array([len(t) for t in texts], int)[pair] for texts in (passages, regions))
    most = np.asarray(most)[pair]
    ramp = np.arange(max(1, int((width - size + most).max()) + 1) + int(most.max()) + 1, dtype=np.int16)
    far = np.int16(1 << 14)
    a = _matrix([passages[k] for k in pair], int(size.max()))
    b = _matrix([bytes(m + 1) + regions[k] for k, m in zip(pair, most.tolist(), strict=True)], int(size.max()) + len(ramp))
    # Cell j of row i is place i + j - most in the region. Padding equals no letter.
    place = ramp - most[:, None]
    row = np.where((place >= 0) & (place <= width[:, None]), np.int16(0), far)
    for i in range(1, a.shape[1] + 1):
        new = row + (b[:, i:i + len(ramp)] != a[:, i - 1:i])
        np.minimum(new[:, :-1], row[:, 1:] + np.int16(1), out=new[:, :-1])
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp
        ends = size == i
        for n in np.flatnonzero(ends):
            places = i + ramp.astype(int) - most[n]
            costs = np.where((places < 1) | (places > width[n]), far, row[n])
            end = int(costs.argmin())
            if costs[end] <= most[n]:
                found[pair[n]] = int(costs[end]), max(0, int(places[end]) - i), int(places[end])
        stay = ~ends & (row.min(axis=1) <= most)
        if not stay.all():
            row, a, b, size, width, most, pair = (x[stay] for x in (row, a, b, size, width, most, pair))
            if not len(pair):
                break
    return found


def _matrix(texts: list[bytes], width: int) -> np.ndarray:
    """One text a row, cut or filled up with zeros."""
    return np.frombuffer(b"".join(t[:width].ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size, whatever its own size."""
    block, size = [], 0
    for item, body in benchmark.select(F.col(item_id).cast("long"), F.col(text)).dropna().toLocalIterator():
        block.append((item, body))
        size += len(body.encode())
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", hits: str = "hits",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to every document the benchmark items whose passages it holds.

    ``hits`` has item, place (in bytes of the text) and fewest edits, or is
    empty; a column of that name is replaced. Items shorter than 24 letters and
    digits, null items and null texts match nothing. Items up to 160 of them are
    found as wholes; of longer ones, every excerpt of 240 or more is found, and a
    shorter one if it holds a whole probe. A benchmark beyond ``BLOCK_BYTES`` is
    searched block by block.
    """
    found = docs.drop(hits).withColumn(hits, F.array().cast(HITS))
    for block in _blocks(benchmark, item_id, item_text):
        probes = docs.sparkSession.sparkContext.broadcast(Probes.of(block))
        found = found.mapInArrow(_searcher(probes, text, hits), found.schema)
    return found


def _searcher(probes, text: str, hits: str):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                data, offsets = text_bytes(part.column(text))
                new = [probes.value.search(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                old = part.column(hits).to_pylist()
                at = part.schema.get_field_index(hits)
                yield part.set_column(at, hits, pa.array([x + y for x, y in zip(old, new, strict=True)], kind))

    return search
