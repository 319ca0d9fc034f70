"""The invoice collector on small made-up inputs, and brute-force checks.

All worklists, register pages, documents and customer names here are invented
for the tests.
"""

from __future__ import annotations

import os
import random

import pytest

from pyspark.sql import functions as F

from quintal.operators import invoices as inv
from quintal.plans import invoices as plans
from quintal.sources import register, worklists

PAGE = """<html><table>
<tr><th>Número</th><th>Cliente</th><th></th></tr>
<tr class="r0"><td>101</td><td>Uno &amp; Cía</td><td><a href="https://h/inv/101.pdf?v=1">I</a></td></tr>
<TR style="display:none"><td>102</td><td>Dos</td><td><a href='https://h/x/b.pdf'>I</a></td></TR>
<tr><td>103</td><td>Tres</td><td><a href="https://h/x/c.pdf">I</a></td></tr>
<tr><td>104</td><td>Cuatro</td><td><a href="https://h/x/d">I</a></td></tr>
<tr><td>105</td><td>Cinco</td><td><a href="https://h/x/e.pdf">I</a></td></tr>
<tr><td>106</td><td>Seis</td><td><a href="https://h/x/f.pdf">I</a></td></tr>
<tr><td>107</td><td>Siete</td><td><a href="https://h/x/g.pd"""
DOCS = [
    ("https://h/inv/101.pdf?v=1", 200, "FACTURA\nNombre o razón Uno RUC: 1\fpágina 2".encode()),
    ("https://h/x/b.pdf", 200, "sin nombre\fNombre o razón Dos RUC: 2".encode()),
    ("https://h/x/c.pdf", 200, b"\xff\xfe\x00binary"),
    ("https://h/x/e.pdf", 404, b"<html>not found</html>"),
]
EXPECTED = [
    (0, "101", "ok", "UNO_101_1.pdf", None),
    (1, "101", "ok", "UNO_101_3.pdf", None),
    (2, "102", "ok", "Factura_102_b.pdf", None),
    (3, "103", "ok", "Factura_103_c.pdf", None),
    (4, "104", "failed", None, "not_pdf_url"),
    (5, "105", "failed", None, "bad_status"),
    (6, "106", "failed", None, "no_document"),
    (7, "10", "failed", None, "not_found"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("collector"))

    def save(rows, schema, name):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))

    save([("facturas_a.txt", "101\r\n 101\t\r\n\r\n102\n103\r104\n105\n106\n10\n"),
          ("facturas_b.txt", "\n  \n\t\n")], "file_name string, content string", "worklist_files")
    save([(1, PAGE)], "page_id long, html string", "register_pages")
    save(DOCS, "url string, http_status int, content binary", "invoice_documents")
    save([("UNO_101.pdf",), ("UNO_101_2.pdf",), ("otro.xlsx",)], "file_name string",
         "existing_files")
    return folder


def test_worklist_lines(spark, tables):
    entries = plans.scan_worklist(spark, tables).orderBy("file_name", "seq").collect()
    assert [(r["file_name"], r["seq"], r["invoice_no"]) for r in entries] == [
        ("facturas_a.txt", i, n) for i, n in
        enumerate(["101", "101", "102", "103", "104", "105", "106", "10"])]
    files = spark.read.parquet(os.path.join(tables, "worklist_files.parquet"))
    assert [r["file_name"] for r in worklists.empty_worklists(files).collect()] == [
        "facturas_b.txt"]


def test_register_rows_skip_unclosed_row(spark, tables):
    rows = plans.register_rows(spark, tables).orderBy("row_pos").collect()
    assert [r["invoice_no"] for r in rows] == [None, "101", "102", "103", "104", "105", "106"]
    assert rows[1]["row_text"] == "101 Uno & Cía I"
    assert rows[2]["url"] == "https://h/x/b.pdf"


def test_collection_run_outcomes(spark, tables, scratch):
    out = plans.invoice_collection_run(spark, tables, run_dir=scratch)
    got = sorted((r["seq"], r["invoice_no"], r["status"], r["saved_name"], r["error"])
                 for r in out.collect())
    assert got == EXPECTED
    written = sorted(os.listdir(os.path.join(scratch, "documents")))
    assert written == ["Factura_102_b.pdf", "Factura_103_c.pdf", "UNO_101_1.pdf",
                       "UNO_101_3.pdf"]
    with open(os.path.join(scratch, "documents", "Factura_103_c.pdf"), "rb") as fh:
        assert fh.read() == DOCS[2][2]
    summary = {r["status"]: r["n"] for r in
               spark.read.parquet(os.path.join(scratch, "run_summary")).collect()}
    assert summary == {"ok": 4, "failed": 4}
    # A rerun into the same folder rewrites the same files.
    plans.invoice_collection_run(spark, tables, run_dir=scratch).collect()
    assert sorted(os.listdir(os.path.join(scratch, "documents"))) == written


def test_summaries_always_list_every_status(spark, tables):
    assert {r["status"]: r["n"] for r in plans.run_summary(spark, tables).collect()} == {
        "ok": 4, "failed": 4}
    assert {r["error"]: r["n"] for r in plans.failure_reasons(spark, tables).collect()} == {
        "not_found": 1, "not_pdf_url": 1, "no_document": 1, "bad_status": 1}


def test_contains_lookup_matches_first_row_with_substring(spark, tables):
    got = {r["seq"]: (r["found"], r["matched_no"]) for r in
           plans.invoice_lookup_contains(spark, tables).collect()}
    assert got[7] == (True, "101")
    assert got[0] == (True, "101")


def greedy_names(rows, existing):
    """Brute force: walk the entries in order and try every suffix."""
    taken = set(existing)
    out = {}
    for file_name, seq, stem in sorted(rows):
        name, k = f"{stem}.pdf", 0
        while name in taken:
            k += 1
            name = f"{stem}_{k}.pdf"
        taken.add(name)
        out[(file_name, seq)] = name
    return out


def named_by_job(spark, rows, existing):
    names = spark.createDataFrame(
        [(f, s, "n", "customer", f"{stem}.pdf", "u") for f, s, stem in rows],
        "file_name string, seq long, invoice_no string, name_kind string, base_name string, "
        "url string")
    return {(r["file_name"], r["seq"]): r["saved_name"] for r in inv.unique_file_names(
        names, spark.createDataFrame([(e,) for e in existing], "file_name string")).collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_unique_names_equal_sequential_walk(spark, seed):
    rnd = random.Random(seed)
    stems = ["A", "A_1", "A_1_2", "A_2", "B", "B_10", "C_0", "C_01", "D_1_1", "D"]
    weights = [20, 3, 2, 2, 10, 1, 2, 1, 2, 3]
    rows = [(f"f{rnd.randint(0, 3)}", i, rnd.choices(stems, weights)[0]) for i in range(300)]
    existing = rnd.sample([f"{s}.pdf" for s in stems] + [f"{s}_{k}.pdf" for s in stems
                                                          for k in range(1, 6)], 25)
    assert named_by_job(spark, rows, existing) == greedy_names(rows, existing)


def test_unique_names_of_many_stems_that_contest_each_other(spark):
    """Stems up to three suffixes deep, in many small folders, so that most names have two takers."""
    rnd = random.Random(5)
    rows, existing = [], []
    for group in range(120):
        stems = [f"G{group}"]
        for _ in range(rnd.randrange(1, 9)):
            stems.append(f"{rnd.choice(stems)}_{rnd.randrange(1, 5)}")
        rows += [(f"f{rnd.randrange(3)}", len(rows) + i, rnd.choice(stems)) for i in range(rnd.randrange(1, 25))]
        existing += {f"{rnd.choice(stems)}_{rnd.randrange(1, 4)}.pdf" for _ in range(rnd.randrange(3))}
    assert named_by_job(spark, rows, existing) == greedy_names(rows, existing)


def test_contains_lookup_equals_brute_force(spark):
    rnd = random.Random(7)
    texts = ["".join(rnd.choice("0123456789 /.") for _ in range(rnd.randint(0, 30)))
             for _ in range(200)]
    reg = spark.createDataFrame(
        [(i // 50, i % 50, t[:5] or None, t, f"u{i}") for i, t in enumerate(texts)],
        "page_id long, row_pos int, invoice_no string, row_text string, url string")
    numbers = ["".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 4)))
               for _ in range(60)]
    pieces = [texts[k][k % 7:k % 7 + n] for k, n in enumerate([5, 7, 9, 11, 13, 16, 17, 20, 24] * 9)]
    numbers += [piece for piece in pieces if piece] + [piece + "x" for piece in pieces]
    numbers += ["junk 123 " * 2000, texts[3] + texts[4], "", " "]  # a long line that is no number
    entries = spark.createDataFrame([("w", i, n) for i, n in enumerate(numbers)],
                                    "file_name string, seq long, invoice_no string")
    got = {r["seq"]: (r["page_id"], r["row_pos"]) for r in
           inv.invoice_lookup_contains(entries, reg).collect()}
    for i, n in enumerate(numbers):
        hits = [(j // 50, j % 50) for j, t in enumerate(texts) if n in t]
        assert got[i] == (hits[0] if hits else (None, None))


def test_entries_without_a_link_are_spread_over_the_tasks(spark):
    lookup = spark.range(4000).selectExpr(
        "'w' AS file_name", "id AS seq", "string(id) AS invoice_no", "id % 10 = 0 AS found",
        "CASE WHEN id % 10 = 0 THEN concat('http://x/', id, '.pdf') END AS url")
    documents = spark.createDataFrame([("http://x/10.pdf", 200, b"x"), ("no link w 7", 200, b"x")],
                                      "url string, http_status int, content binary")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        checks = inv.document_checks(lookup, documents).withColumn("task", F.spark_partition_id())
        assert {r["error"]: r["count"] for r in checks.groupBy("error").count().collect()} == {
            None: 1, "no_document": 399, "not_found": 3600}
        tasks = [r["count"] for r in checks.where("error = 'not_found'").groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) > 4 and max(tasks) < 1200


def test_register_parser_on_dirty_rows(spark):
    # Made-up page fragments for the test.
    pages = spark.createDataFrame([(1, "<tr><td>1</td></tr><tr\n data-x='1'><td> 2 </td>"
                                       "<td><a href=\"u?a=1&amp;b=2\">x</a></td></tr><tr><td>3")],
                                  "page_id long, html string")
    rows = register.register_rows(pages).orderBy("row_pos").collect()
    assert [(r["row_pos"], r["invoice_no"], r["url"]) for r in rows] == [
        (0, "1", None), (1, "2", "u?a=1&b=2")]


def test_register_duplicates_equal_brute_force(spark):
    from datasets import data_dir
    from quintal.runtime import read_table

    reg = register.register_rows(read_table(spark, data_dir("odd"), "register_pages"))
    rows = [r for r in reg.collect() if r["invoice_no"] is not None]
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(r["invoice_no"], []).append(r)
    expected = {
        n: (len(g), len({r["page_id"] for r in g}), len({r["url"] for r in g if r["url"]}),
            min((r["page_id"], r["row_pos"]) for r in g))
        for n, g in groups.items() if len(g) > 1
    }
    got = {r["invoice_no"]: (r["rows"], r["pages"], r["urls"], (r["first_page_id"],
                                                                 r["first_row_pos"]))
           for r in inv.register_duplicates(reg).collect()}
    assert expected and got == expected
