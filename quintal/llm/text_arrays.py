"""Words, shingles and characters of many texts at once, as NumPy arrays.

Arrow hands a column of texts to Python as one byte buffer with offsets. These
helpers work on that buffer directly, so the cost is a few array operations a
byte and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

SLICE_BYTES = 1 << 20
WORDS_PER_SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each.

    A single longer text still comes whole, in a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (null: empty)."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base modulo 2**64, and their inverses."""
    def table(base: int) -> np.ndarray:
        out = np.ones(size, np.uint64)
        out[1:] = np.uint64(base)
        return np.multiply.accumulate(out)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=3)
def _byte_tables(terms: bool, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte (``fold``: A-Z as a-z), and which bytes stand between words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    space = np.zeros(256, bool)
    space[[b for b in range(128) if not chr(b).isalnum()] if terms else [0x20, *range(0x09, 0x0E)]] = True
    return values, space


def word_hashes(data: np.ndarray, offsets: np.ndarray, terms: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in order, and where each text's words start.

    Words are runs without the six ASCII white-space characters; A-Z count as a-z.
    With ``terms`` every other ASCII character but letters and digits parts words too.
    """
    hashes, starts, _ = find_words(data, offsets, terms)
    return hashes, np.searchsorted(starts, offsets).astype(np.int64)


def gather_lists(flat: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen lists one after the other, and where each starts, with the total at the end.

    ``flat`` holds all lists in a row and ``counts`` their lengths.
    """
    n = counts[chosen]
    before = np.concatenate(([0], np.cumsum(n)))
    starts = (np.cumsum(counts) - counts)[chosen]
    return flat[np.repeat(starts - before[:-1], n) + np.arange(before[-1])], before


def find_words(data: np.ndarray, offsets: np.ndarray, terms: bool = False,
               fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word; without ``fold`` capitals differ from small letters."""
    values, space = _byte_tables(terms, fold)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank = space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(~blank & (np.concatenate(([True], blank[:-1])) | cut[:-1]))
    ends = np.flatnonzero(~blank & (np.concatenate((blank[1:], [True])) | cut[1:])) + 1
    powers, inverses = _powers(SLICE_BYTES if len(data) <= SLICE_BYTES else 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, ends


def shingle_sets(column: pa.Array, words: int = WORDS_PER_SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer words than a shingle has its whole sequence as the only
    one; a text without words has an empty set.
    """
    hashes, first = word_hashes(*text_bytes(column))
    factors = mix(np.arange(11, 11 + words, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    full = max(0, len(hashes) - words + 1)
    shingles = np.zeros(full, np.uint64)
    for k in range(words):
        shingles += hashes[k:k + full] * factors[k]
    shingles = mix(shingles)
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= words:
            found = np.sort(shingles[start:end - words + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > start:
            short = (hashes[start:end] * factors[:end - start]).sum(dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(end - start)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and where each text starts (null: empty)."""
    data, offsets = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    leading = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return points, leading[offsets]
