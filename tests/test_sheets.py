"""Sheet exports in CSV and JSON-lines form. All file contents are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from decimal import Decimal

import pytest

from quintal.operators import ledger
from quintal.sources import sheets

CSV_FULL = (
    ' Fecha entrega,Cliente , Producto ,Total producto,Vendedora  ,Producto dashboard,Zona\r\n'
    '05/01/2025,"Bar, Centro","AJO (COD: 0,45)",700,Ana,"AJO (COD: 0,45)","Norte\r\nlejos"\r\n'
    '06/01/2025,"Hotel ""Río""",PAPA,,Bea,,\r\n'
    'sin fecha,X,Y,1,Ana,Y,\r\n'
)
CSV_NO_OPTIONALS = 'Cliente,Producto,Total producto,Fecha entrega\n Kiosco ,TOMATE x kg,15.000,2025-01-07\n'
CSV_MISSING = 'Cliente,Producto,Total producto\nA,B,1\n'
CSV_HEADER_ONLY = 'Fecha entrega,Cliente,Producto,Total producto,Vendedora,Producto dashboard\n'
JSONL = (
    '{"Fecha entrega ": "5/1/25", "Cliente": " Bar-Centro", "Producto": "PAPA", '
    '"Total producto": 9000, "Vendedora": "Ana", "Producto dashboard": null}\n'
    '\n'
    '{"Fecha entrega": "07/01/2025", "Cliente": "Kiosco", "Producto": "ACELGA", '
    '"Total producto": "1,5"}\n'
)
FILES = [
    ("a.csv", "csv", CSV_FULL), ("b.csv", "csv", CSV_NO_OPTIONALS), ("c.csv", "csv", CSV_MISSING),
    ("d.csv", "csv", CSV_HEADER_ONLY), ("e.jsonl", "jsonl", JSONL),
]


@pytest.fixture(scope="module")
def files(spark):
    stamp = dt.datetime(2025, 2, 1)
    return spark.createDataFrame([(n, f, stamp, c) for n, f, c in FILES],
                                 "file_name string, file_format string, exported_at timestamp, "
                                 "content string")


def test_csv_records_keep_raw_text(files):
    rows = {(r["file_name"], r["record_no"]): r for r in sheets.scan_sales_csv(files).collect()}
    assert sorted(rows) == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1), ("c.csv", 1)]
    first = rows[("a.csv", 1)]
    assert (first["customer"], first["product"], first["amount"]) == (
        "Bar, Centro", "AJO (COD: 0,45)", "700")
    second = rows[("a.csv", 2)]
    assert second["customer"] == 'Hotel "Río"' and second["amount"] is None
    assert rows[("b.csv", 1)]["customer"] == " Kiosco " and rows[("b.csv", 1)]["seller"] is None


def test_json_records(files):
    rows = {r["record_no"]: r for r in sheets.scan_sales_records(files).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["delivery_date"] == "5/1/25" and rows[1]["amount"] == "9000"
    assert rows[1]["product_override"] is None and rows[2]["seller"] is None


def test_required_columns(files):
    got = {r["file_name"]: (r["missing"], r["accepted"], r["data_records"])
           for r in sheets.require_columns(files).collect()}
    assert got == {
        "a.csv": ([], True, 3), "b.csv": ([], True, 1),
        "c.csv": (["Fecha entrega"], False, 1), "d.csv": ([], True, 0),
        "e.jsonl": ([], True, 2),
    }
    messages = [r["message"] for r in sheets.rejection_messages(files).collect()]
    assert messages == ["rejected c.csv: missing columns Fecha entrega"]


def test_ingest_cleans_accepted_files(files):
    rows = {(r["file_name"], r["record_no"]): r for r in
            ledger.clean_sheet_records(sheets.raw_sheet_records(files)).collect()}
    assert sorted(rows) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("e.jsonl", 1),
                            ("e.jsonl", 2)]
    b = rows[("b.csv", 1)]
    assert (b["customer"], b["product_base"], b["amount"], b["seller"], b["week_label"]) == (
        "Kiosco", "TOMATE x kg", Decimal("15.0000"), "", "2025-S02")
    assert rows[("a.csv", 2)]["product_base"] == ""
    e1 = rows[("e.jsonl", 1)]
    assert (e1["delivery_date"], e1["customer_key"], e1["product_base"]) == (
        dt.date(2025, 1, 5), "BAR CENTRO", "")
    assert rows[("e.jsonl", 2)]["amount"] == Decimal("0.0000")


def _plainly_read(content: str) -> list[tuple]:
    """Every record after the header, read in one go."""
    records = csv.reader(io.StringIO(content, newline=""))
    header = [h.strip() for h in next(records)]
    places = [header.index(name) for name in ("Cliente", "Total producto")]
    return [(no, *[(r[i] or None) if i < len(r) else None for i in places])
            for no, r in enumerate(filter(None, records), start=1)]


def test_pieces_of_a_file_give_the_records_of_the_whole(spark):
    """Stray, doubled and unclosed quotes, blank lines and all line ends, cut at many places."""
    rng = random.Random(7)
    parts = ['"', '""', ",", "\n", "\r\n", "\r", "a", "é,", '"x\ny",', "b,c\n", '""\n', "\n\n"]
    contents = {f"{i}.csv": " Cliente,Total producto\r\n" + "".join(rng.choices(parts, k=rng.randrange(60)))
                for i in range(150)}
    contents["quoted header.csv"] = 'Cliente,"Total producto\n",Zona\nAna,5,"' + "x\n" * 40 + '"\nEva,6,\n""'
    files = spark.createDataFrame([(n, "csv", c) for n, c in contents.items()],
                                  "file_name string, file_format string, content string")
    wanted = {name: _plainly_read(c) for name, c in contents.items()}
    for piece_chars in (1, 9, 1000):
        got = {name: [] for name in contents}
        for r in sheets.scan_sales_csv(files, piece_chars).collect():
            got[r["file_name"]].append((r["record_no"], r["customer"], r["amount"]))
        assert {name: sorted(rows, key=lambda r: r[0]) for name, rows in got.items()} == wanted
        counts = {r["file_name"]: r["data_records"] for r in sheets.sheet_headers(files, piece_chars).collect()}
        assert counts == {name: len(rows) for name, rows in wanted.items()}
