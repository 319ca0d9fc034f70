"""Scalar rules: dates, amounts, keys, ISO weeks, formatting, links and slugs."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quintal.functions import dates, numbers, text
from quintal.functions import documents as doc


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_delivery_date(spark):
    cases = {
        "5/1/25": dt.date(2025, 1, 5),
        "05/01/2025 10:30": dt.date(2025, 1, 5),
        "05/01/2025 7:05:09": dt.date(2025, 1, 5),
        " 03/12/2024\t ": dt.date(2024, 12, 3),
        "2022-01-10 00:00:00": dt.date(2022, 1, 10),
        "2022-01-10": dt.date(2022, 1, 10),
        "01/13/2025": None,
        "31/02/2024": None,
        "29/02/2024": dt.date(2024, 2, 29),
        "sin fecha": None,
        "": None,
        None: None,
        "05/01/2025 25:00": None,
        "2025-1-5": None,
        "5/1/025": None,
        "5/1/25 10:30": dt.date(2025, 1, 5),
        "29/2/23": None,
        "2025": None,
        "2025-01": None,
        "2025-01-10T00:00": None,
        "05/01/2025\n06/01/2025": None,
        "\u00a05/1/2025\n": dt.date(2025, 1, 5),
    }
    got = one_column(spark, list(cases), dates.parse_delivery_date)
    assert dict(zip(cases, got)) == cases


def test_parse_amount_has_no_locale(spark):
    cases = {
        "15.000": Decimal("15.0000"), "1.234.567": Decimal("0.0000"),
        "1,5": Decimal("0.0000"), "  84000 ": Decimal("84000.0000"),
        "-5000": Decimal("-5000.0000"), "+7": Decimal("7.0000"), ".5": Decimal("0.5000"),
        "Gs. 27000": Decimal("0.0000"), "s/d": Decimal("0.0000"), "-": Decimal("0.0000"),
        "12345678901234567890123": Decimal("0.0000"), "": Decimal("0.0000"),
        None: Decimal("0.0000"), "1e5": Decimal("0.0000"), "NaN": Decimal("0.0000"),
        "\u00a07.\u2003\n": Decimal("7.0000"), "1\n2": Decimal("0.0000"), "99999999999999999": Decimal("0.0000"),
    }
    got = one_column(spark, list(cases), numbers.parse_amount)
    assert dict(zip(cases, got)) == cases


def test_customer_key_merges_case_and_hyphens_but_not_accents(spark):
    raw = ["Café - del  Sur", "Bar-Centro", "bar  centro", "BAR - CENTRO", "Hotel Río",
           "Hotel Rio", "\tN/A ", None]
    keys = one_column(spark, raw, lambda c: text.customer_key(text.strip_text(c)))
    assert keys == ["CAFÉ DEL SUR", "BAR CENTRO", "BAR CENTRO", "BAR CENTRO", "HOTEL RÍO",
                    "HOTEL RIO", "N/A", ""]
    assert one_column(spark, keys, text.customer_key) == keys


def test_iso_week_fields(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),)], "d date")
    rows = df.select(dates.week_label_of(F.col("d")), dates.week_start(F.col("d")),
                     dates.week_range(dates.week_start(F.col("d")))).collect()
    assert [tuple(r) for r in rows] == [
        ("2025-S01", dt.date(2024, 12, 30), "30/12/2024 al 05/01/2025"),
        ("2020-S53", dt.date(2020, 12, 28), "28/12/2020 al 03/01/2021"),
    ]


def test_number_formatting(spark):
    ints = one_column(spark, [7000.5, -1234567.5, -0.4, None, 0.5, 1.5], numbers.format_integer,
                      "double")
    assert ints == ["7.000", "-1.234.568", "0", "0", "0", "2"]
    pcts = one_column(spark, [1234.56, 0.35, -0.04, None], numbers.format_percent, "double")
    assert pcts == ["1.234,6%", "0,3%", "-0,0%", "0,0%"]


def test_pct_change_and_ratio(spark):
    df = spark.createDataFrame([(8000.0, 3000.0), (5.0, 0.0), (1.0, -2.0)], "c double, p double")
    got = [round(r[0], 4) for r in df.select(numbers.pct_change(F.col("c"), F.col("p"))).collect()]
    assert got == [166.6667, 0.0, -150.0]


def test_url_file_name(spark):
    cases = {
        "https://example.com/a/f.PDF?x=1": "f.PDF",
        "https://example.com/get?f=a.pdf": "get.pdf",
        "https://example.com/a.pdf?p=x/y": "y.pdf",
        "https://example.com/a.pdf#p2": "a.pdf#p2.pdf",
    }
    assert one_column(spark, list(cases), doc.url_file_name) == list(cases.values())


def test_customer_slug(spark):
    cases = {
        "Café Ñandú (Centro), S.A.": "CAFE_NANDU_CENTRO_SA",
        "D’Oro & Hijos - Sur / Este": "DORO_&_HIJOS_-_SUR_ESTE",
        "_ ... _": None,
        "Müller  \"Gran\"   Ça": "MULLER_GRAN_CA",
    }
    assert one_column(spark, list(cases), text.customer_slug) == list(cases.values())


def test_accents_drop_as_in_canonical_decomposition(spark):
    names = ["Ñandú Café", "한국 가게 각", "Å İ ǖ", "কো ো", "\U0001d15e plain", "", "日本"]
    want = ["".join(c for c in unicodedata.normalize("NFD", n) if unicodedata.category(c) != "Mn") for n in names]
    assert one_column(spark, names, text.drop_accents) == want


@pytest.mark.parametrize("page, slug", [
    ("NOMBRE O RAZÓN Café\nÑandú S.A. RUC: 1", "CAFE_NANDU_SA"),
    ("Nombre o razon Uno RUC 1 Nombre o razón Dos RUC 2", "DOS"),
    ("Nombre o razón social: Uno RUC 1", "SOCIAL_UNO"),
    ("Nombre o razón: Uno RUC: 1", None),
    ("nombre o razón  Dos  Espacios  ruc: 9", "DOS_ESPACIOS"),
    ("Nombre o razón RUC: 1", None),
])
def test_document_slug(spark, page, slug):
    assert one_column(spark, [page], doc.document_slug) == [slug]


def test_first_page(spark):
    bodies = [b"uno\x0cdos", b"", None, b"\xff\xfe", b"  \n\x0cdos", "ñ".encode()]
    df = spark.createDataFrame([(b,) for b in bodies], "c binary")
    got = [r[0] for r in df.select(doc.first_page(F.col("c"))).collect()]
    assert got == ["uno", None, None, None, None, "ñ"]


def test_register_row_parts(spark):
    # Made-up register rows for the test.
    rows = [
        '<TR class="x"><td> 100&nbsp;1 </td><td><a href="https://h/a.pdf?x=1&amp;y=2">I</a></td>',
        "<tr><th>Número</th></tr>",
        "<tr><td>7</td><td><a target='_b' href='u.PDF'>x</a></td>",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "h string")
    got = df.select(doc.first_cell_text(F.col("h")), doc.first_link(F.col("h")),
                    doc.html_text(F.col("h"))).collect()
    assert [tuple(r) for r in got] == [
        ("100 1", "https://h/a.pdf?x=1&y=2", "100 1 I"),
        (None, None, "Número"),
        ("7", "u.PDF", "7 x"),
    ]
