"""Raw sheet exports: CSV and JSON-lines files stored as rows of (file_name, content).

CSV records may hold quoted commas and line breaks, so whether a line end also ends
a record depends on every quote before it. A long file is cut into pieces at line
ends, and tasks of their own read each piece both ways: as if it began with a record
and as if it began inside quotes. Going through these few figures in order tells how
each piece does begin and how many records stand before it. A piece that begins inside
quotes is put back behind the one before, and all pieces are parsed in parallel by
Python's ``csv`` module. JSON-lines files split on line ends and parse on the JVM with
``from_json``.
"""

from __future__ import annotations

import csv
import io
import json
import logging
import re
import sys
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from quintal.functions.text import EDGE_WS
from quintal.runtime import ship_with_tasks

log = logging.getLogger(__name__)

# Sheet header -> ledger column, in sheet order.
SHEET_COLUMNS = {
    "Fecha entrega": "delivery_date",
    "Cliente": "customer",
    "Producto": "product",
    "Total producto": "amount",
    "Vendedora": "seller",
    "Producto dashboard": "product_override",
}
# Headers a file must have to be accepted, in the order they are reported.
REQUIRED = ["Fecha entrega", "Cliente", "Producto", "Total producto"]

RAW_RECORD_SCHEMA = (
    "file_name string, record_no bigint, delivery_date string, customer string, "
    "product string, amount string, seller string, product_override string"
)
PIECE_SCHEMA = "file_name string, columns array<string>, piece int, text string"
READING_SCHEMA = ("file_name string, columns array<string>, piece int, records bigint, open boolean, "
                  "records_if_quoted bigint, open_if_quoted boolean")
PLACE_SCHEMA = "file_name string, columns array<string>, piece int, first int, before bigint, records bigint"
LINE_END = r"\r\n|\r|\n"
LINE = re.compile(rf"[^\r\n]*(?:{LINE_END})|[^\r\n]+")
PIECE_CHARS = 4_000_000  # longer CSV files are cut into pieces of about this length
BATCH_RECORDS = 20_000  # records handed back to Spark at a time
MARK = "\x1e"


def _csv_reader(lines: Iterator[str]) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)  # set here, as it holds for one worker process only
    return csv.reader(lines)


def _header(content: str) -> tuple[list[str], int]:
    """The trimmed names of a file's first record, and where the next record begins."""
    end = 0

    def lines() -> Iterator[str]:
        nonlocal end
        for line in LINE.finditer(content):
            end = line.end()
            yield line.group()

    names = next(_csv_reader(lines()), [])
    return [n.strip() for n in names], end


def _cutter(piece_chars: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each file's data in pieces that begin behind a line end; one empty piece if it has none."""
        for pdf in batches:
            for file_name, content in zip(pdf["file_name"], pdf["content"]):
                columns, start = _header(content)
                piece = 0
                while piece == 0 or start < len(content):
                    line = LINE.match(content, min(start + piece_chars, len(content)))
                    end = line.end() if line else len(content)
                    yield pd.DataFrame({"file_name": [file_name], "columns": [columns], "piece": [piece],
                                        "text": [content[start:end]]})
                    piece, start = piece + 1, end
    return cut


def _reading(text: str, quoted: bool) -> tuple[int, bool]:
    """How many records begin in a piece, and whether it ends inside quotes.

    A mark on a line of its own is a record of its own only outside quotes.
    """
    ended = text if not text or text[-1] in "\r\n" else text + "\n"
    last, records = None, 0
    for last in _csv_reader(io.StringIO('"' * quoted + ended + MARK, newline="")):
        records += bool(last)
    is_open = last != [MARK]
    return records - quoted - (not is_open), is_open


def _readings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        plain = [_reading(text, False) for text in pdf["text"]]
        # The first piece of a file follows its header, so it never begins inside quotes.
        quoted = [_reading(text, True) if piece else (0, True) for piece, text in zip(pdf["piece"], pdf["text"])]
        yield pdf[["file_name", "columns", "piece"]].assign(
            records=[n for n, _ in plain], open=[o for _, o in plain],
            records_if_quoted=[n for n, _ in quoted], open_if_quoted=[o for _, o in quoted])


def _places(readings: pd.DataFrame) -> pd.DataFrame:
    """One file's pieces in order: the piece that each is parsed with, and the records before and in it."""
    first, before, quoted, out = 0, 0, False, []
    for r in readings.sort_values("piece").itertuples(index=False):
        first = first if quoted else r.piece
        records = r.records_if_quoted if quoted else r.records
        out.append((r.file_name, r.columns, r.piece, first, before, records))
        before += records
        quoted = r.open_if_quoted if quoted else r.open
    return pd.DataFrame(out, columns=["file_name", "columns", "piece", "first", "before", "records"])


def _parse_csv(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file_name, columns, before, text in zip(pdf["file_name"], pdf["columns"], pdf["before"], pdf["text"]):
            names = list(columns)
            fields = {col: names.index(name) for name, col in SHEET_COLUMNS.items() if name in names}
            records = filter(None, _csv_reader(io.StringIO(text, newline="")))
            while part := list(islice(records, BATCH_RECORDS)):
                out = {"file_name": file_name, "record_no": range(before + 1, before + 1 + len(part))}
                for col in SHEET_COLUMNS.values():
                    i = fields.get(col, sys.maxsize)
                    out[col] = pd.Series([(r[i] or None) if i < len(r) else None for r in part], dtype=object)
                yield pd.DataFrame(out)
                before += len(part)


def _of_format(files: DataFrame, fmt: str) -> DataFrame:
    return files.filter(F.col("file_format") == fmt).select("file_name", "content")


def _csv_pieces(files: DataFrame, piece_chars: int) -> tuple[DataFrame, DataFrame]:
    """The CSV files of one piece, read where they are stored, and the pieces of longer ones, dealt over all tasks."""
    texts = _of_format(files, "csv").select("file_name", F.coalesce("content", F.lit("")).alias("content"))
    is_long = F.length("content") > piece_chars
    whole, cut = (texts.filter(f).mapInPandas(_cutter(piece_chars), PIECE_SCHEMA) for f in (~is_long, is_long))
    return whole, cut.repartition("file_name", "piece")


def _csv_places(pieces: DataFrame) -> DataFrame:
    return pieces.mapInPandas(_readings, READING_SCHEMA).groupBy("file_name").applyInPandas(_places, PLACE_SCHEMA)


def scan_sales_csv(files: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """CSV exports as raw text records under the ledger's column names.

    No trimming or parsing: values are exactly as written, empty fields and
    absent columns are null. Files missing required columns are still read.
    File names are unique. Files longer than ``piece_chars`` are parsed by
    several tasks, with the same records and numbers.
    """
    whole, pieces = _csv_pieces(files, piece_chars)
    placed = pieces.join(_csv_places(pieces).select("file_name", "piece", "first", "before"), ["file_name", "piece"])
    joined = placed.groupBy("file_name", "first").agg(
        F.any_value("columns").alias("columns"), F.min("before").alias("before"),
        F.array_sort(F.collect_list(F.struct("piece", "text"))).alias("parts"))
    texts = joined.select("file_name", "columns", "before", F.array_join("parts.text", "").alias("text"))
    alone = whole.select("file_name", "columns", F.lit(0).cast("bigint").alias("before"), "text")
    return alone.unionByName(texts).mapInPandas(_parse_csv, RAW_RECORD_SCHEMA)


@F.pandas_udf(MapType(StringType(), StringType()))
def _json_texts(lines: pd.Series) -> pd.Series:
    """Each object's values as text, numbers exactly as written; null for a line that is no object."""
    def read(line: str) -> dict[str, str | None] | None:
        try:
            found = json.loads(line, parse_float=str, parse_int=str)
        except ValueError:
            return None
        if not isinstance(found, dict):
            return None
        return {k: v if v is None or isinstance(v, str) else json.dumps(v) for k, v in found.items()}

    return pd.Series([read(line) for line in lines], dtype=object)


def _json_objects(files: DataFrame) -> DataFrame:
    lines = F.filter(F.split(F.col("content"), LINE_END, -1),
                     lambda x: F.regexp_like(x, F.lit(r"\S")))
    exploded = _of_format(files, "jsonl").select(
        "file_name", F.posexplode(lines).alias("pos", "line"))
    return exploded.select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("record_no"),
        _json_texts("line").alias("obj"))


def _trimmed(key: Column) -> Column:
    return F.regexp_replace(key, EDGE_WS, "")


def _json_value(obj: Column, name: str) -> Column:
    matching = F.map_filter(obj, lambda k, v: _trimmed(k) == F.lit(name))
    return F.try_element_at(F.map_values(matching), F.lit(1))


def scan_sales_records(files: DataFrame) -> DataFrame:
    """JSON-lines exports as raw text records; keys are matched after trimming.

    String values are kept exactly; JSON numbers become their text; JSON null
    and missing keys are null.
    """
    objects = _json_objects(files)
    return objects.select(
        "file_name", "record_no",
        *[_json_value(F.col("obj"), sheet).alias(col) for sheet, col in SHEET_COLUMNS.items()])


def sheet_headers(files: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Per file: its trimmed column names and number of data records."""
    whole, pieces = _csv_pieces(files, piece_chars)
    csv_headers = _csv_places(whole.unionByName(pieces)).groupBy("file_name").agg(
        F.any_value("columns").alias("columns"), F.sum("records").alias("data_records"))
    objects = _json_objects(files)
    # Sets of keys merge within each task, so a file's keys are shuffled once per task.
    keys = objects.select("file_name", F.posexplode_outer(F.map_keys("obj")).alias("pos", "key"))
    json_headers = keys.groupBy("file_name").agg(
        F.collect_set(_trimmed(F.col("key"))).alias("columns"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("data_records"),
    )
    # A JSON-lines file without any object still has a header row of its own.
    empty_json = _of_format(files, "jsonl").join(objects.select("file_name"), "file_name",
                                                 "left_anti").select(
        "file_name", F.array().cast("array<string>").alias("columns"),
        F.lit(0).cast("bigint").alias("data_records"))
    return csv_headers.unionByName(json_headers).unionByName(empty_json)


def require_columns(files: DataFrame) -> DataFrame:
    """Per file: the missing required columns (in order), acceptance and record count."""
    headers = sheet_headers(files)
    required = F.array(*[F.lit(r) for r in REQUIRED])
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("columns"), r))
    return headers.select(
        "file_name", missing.alias("missing"), (F.size(missing) == 0).alias("accepted"),
        F.col("data_records").cast("bigint").alias("data_records"))


def rejection_messages(files: DataFrame) -> DataFrame:
    """One message per rejected file, naming every missing column."""
    checks = require_columns(files).filter(~F.col("accepted"))
    return checks.select("file_name", F.concat(
        F.lit("rejected "), F.col("file_name"), F.lit(": missing columns "),
        F.array_join("missing", ", ")).alias("message"))


def raw_sheet_records(files: DataFrame) -> DataFrame:
    """Raw records of every accepted file with the file's optional-column flags."""
    headers = sheet_headers(files).select(
        "file_name",
        F.array_contains("columns", "Vendedora").alias("has_seller"),
        F.array_contains("columns", "Producto dashboard").alias("has_override"),
        F.forall(F.array(*[F.lit(r) for r in REQUIRED]),
                 lambda r: F.array_contains(F.col("columns"), r)).alias("accepted"),
    )
    records = scan_sales_csv(files).unionByName(scan_sales_records(files))
    accepted = headers.filter("accepted").drop("accepted")
    return records.join(accepted, "file_name")


def log_rejections(files: DataFrame) -> list[str]:
    """Log and return the rejection messages (one small row per rejected file)."""
    messages = [r["message"] for r in rejection_messages(files).collect()]
    for m in messages:
        log.warning(m)
    return messages


ship_with_tasks(__name__)
