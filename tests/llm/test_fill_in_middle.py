"""Fill-in-the-middle forms against a plain version on strings, and exact restoration."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quintal.llm.fill_in_middle import FillInMiddle, exchange

TEXTS = [None, "", "a", "one", "Ünïté, two  words\n日本 😀!", "holds <M> itself", "<", "a<P b>S> <", "é" * 5000, "word " * 40_000,
         *(f"text {k} with some words, a {k * k} and more…" for k in range(300))]


def plainly(doc_id: int | None, text: str) -> tuple:
    """The same rule written on strings and lists of units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_equal_the_plain_version_and_restore(spark):
    rows = [(k if k % 50 else None, text, "clash") for k, text in enumerate(TEXTS, 1)] + [(7, "twice", ""), (7, "twice", "")]
    forms = FillInMiddle()
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    filled = docs.withColumn("filled", forms.fill("text", "doc_id")).withColumn(
        "restored", forms.restore("filled.output", "filled.form")).collect()
    assert [tuple(r["filled"]) for r in filled] == [plainly(i, text or "") for i, text, _ in rows]
    assert [r["restored"] for r in filled] == [text or "" for _, text, _ in rows]
    assert {r["filled"]["form"] for r in filled} == {"plain", "psm", "spm"}
    assert docs.limit(0).select(forms.fill("text", "doc_id")).count() == 0


@given(st.binary(max_size=40), st.integers(0, 40), st.integers(0, 40))
def test_exchange_is_undone_by_its_mirror(data, a, b):
    start, middle = sorted((min(a, len(data)), min(b, len(data))))
    buffer = bytearray(data)
    exchange(buffer, start, middle, len(data))
    assert bytes(buffer) == data[:start] + data[middle:] + data[start:middle]
    exchange(buffer, start, start + len(data) - middle, len(data))
    assert bytes(buffer) == data


def test_marks_that_run_into_each_other_are_refused():
    with pytest.raises(ValueError):
        FillInMiddle(prefix="<a", suffix="a>")
    text = "left middle right"
    own = FillInMiddle(prefix="<|prefix|>", suffix="<|suffix|>", middle="<|middle|>")
    out = own.rearrange(text.encode(), 5, 12, "psm")
    assert out == b"<|prefix|>left <|suffix|>right<|middle|>middle " and own.restore_text(out, "psm") == text.encode()
