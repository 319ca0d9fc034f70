"""Fill-in-the-middle training texts, rearranged in place and restored exactly.

A text is cut into prefix, middle and suffix between units (runs of ASCII
letters, or single other characters). Marks go in at the cuts, and neighbouring
blocks change places by three reversals in one buffer:

* ``psm``: prefix, suffix, middle
* ``spm``: suffix, prefix, middle
* ``plain``: the text as it is

The same exchange run backwards gives the text back.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quintal.llm.text_arrays import slices, text_bytes
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FILLED = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring blocks [start, middle) and [middle, end) by reversing each, then both."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


class _Units:
    """Where the units of several texts start, and how many characters precede each byte."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        lead = (self.data & 0xC0) != 0x80
        small = self.data | 0x20
        letter = (small >= ord("a")) & (small <= ord("z"))
        inside = np.zeros(len(self.data) + 1, bool)
        inside[1:-1] = letter[1:] & letter[:-1]
        inside[self.offsets] = False
        self.starts = np.append(np.flatnonzero(lead & ~inside[:-1]), len(self.data))
        self.first = np.searchsorted(self.starts, self.offsets)
        self.characters = np.concatenate(([0], np.cumsum(lead)))

    def place(self, text: int, units: int) -> int:
        """The byte after the first ``units`` units of a text."""
        return int(min(self.starts[self.first[text] + units], self.offsets[text + 1]))


@dataclass(frozen=True)
class FillInMiddle:
    """How texts are rearranged.

    ``seed`` and a document's id alone decide its cuts and form: of the texts
    that can be cut, ``plain_percent`` stay plain, and ``suffix_first_percent``
    of the others put the suffix first. Texts that are null, empty or hold a
    mark stay plain. A null id counts as empty; equal ids are cut alike.
    """

    seed: int = 1
    plain_percent: int = 10
    suffix_first_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix, self.suffix, self.middle)
        touching = any(a[-k:] == b[:k] for a in marks for b in marks for k in range(1, min(len(a), len(b))))
        if touching or len(set(marks)) < 3 or "" in marks or any(a in b for a in marks for b in marks if a != b):
            raise ValueError("marks must differ, and none may hold or run into another")

    def fill(self, text: str | Column, doc_id: str | Column) -> Column:
        """A struct of ``n`` (units), ``form, prefix_chars, middle_chars`` (characters; null if plain) and ``output``."""
        key = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))

        @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
        def filled(texts: pa.Array, keys: pa.Array) -> pa.Array:
            rows = pa.RecordBatch.from_arrays([texts, keys], ["text", "key"])
            parts = [self._fill_slice(part) for part in slices(rows, "text")]
            return pa.concat_arrays(parts) if parts else pa.array([], FILLED)

        return filled(text, key)

    def restore(self, output: str | Column, form: str | Column) -> Column:
        """The text that an output was made of."""
        @F.arrow_udf("string")
        def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
            rows = pa.RecordBatch.from_arrays([outputs, forms], ["output", "form"])
            parts = [pa.array([None if o is None else self.restore_text(o, f) for o, f in zip(
                pc.cast(part.column("output"), pa.large_binary()).to_pylist(), part.column("form").to_pylist(), strict=True)],
                pa.string()) for part in slices(rows, "output")]
            return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

        return restored(output, form)

    def _choices(self, key: str) -> list[int]:
        digest = hashlib.sha256(f"{self.seed}:{key}".encode()).hexdigest()
        return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]

    def _fill_slice(self, rows: pa.RecordBatch) -> pa.Array:
        units = _Units(rows.column("text"))
        body = units.data.tobytes()
        marks = [m.encode() for m in (self.prefix, self.suffix, self.middle)]
        out = []
        for k, key in enumerate(rows.column("key").to_pylist()):
            start, end = int(units.offsets[k]), int(units.offsets[k + 1])
            n = int(units.first[k + 1] - units.first[k])
            one, two, form, order = self._choices(key)
            if start == end or form % 100 >= 100 - self.plain_percent or any(body.find(m, start, end) >= 0 for m in marks):
                out.append((n, PLAIN, None, None, body[start:end]))
                continue
            a, b = (units.place(k, c) for c in sorted((one % (n + 1), two % (n + 1))))
            form = SUFFIX_FIRST if order % 100 < self.suffix_first_percent else PREFIX_FIRST
            before = units.characters[[start, a, b]]
            out.append((n, form, int(before[1] - before[0]), int(before[2] - before[1]),
                        self.rearrange(body[start:end], a - start, b - start, form)))
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in out], field.type) for i, field in enumerate(FILLED)], fields=list(FILLED))

    def rearrange(self, text: bytes, cut: int, second_cut: int, form: str) -> bytes:
        """``text`` with marks, its blocks in the order of ``form``; the cuts are byte positions."""
        prefix, suffix, middle = self.prefix.encode(), self.suffix.encode(), self.middle.encode()
        buffer = bytearray(text)
        buffer[second_cut:second_cut] = suffix
        buffer[cut:cut] = middle
        buffer[:0] = prefix
        tail = second_cut + len(prefix) + len(middle)
        exchange(buffer, 0 if form == SUFFIX_FIRST else cut + len(prefix), tail, len(buffer))
        return bytes(buffer)

    def restore_text(self, output: bytes, form: str) -> bytes:
        """Run the exchange of ``form`` backwards and take the marks out."""
        if form == PLAIN:
            return output
        prefix, suffix, middle = self.prefix.encode(), self.suffix.encode(), self.middle.encode()
        buffer = bytearray(output)
        moved, kept = (suffix, middle) if form == PREFIX_FIRST else (suffix, prefix)
        exchange(buffer, buffer.index(moved), buffer.index(kept), len(buffer))
        for mark in (suffix, middle, prefix):
            at = buffer.index(mark)
            del buffer[at:at + len(mark)]
        return bytes(buffer)
