"""ERP search-result pages turned into register rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.functions import documents as doc


def register_rows(pages: DataFrame) -> DataFrame:
    """One row per <tr> of every stored result page, in register order.

    A row runs from a <tr> start tag (any case, any attributes) to the first
    closing tag; an unclosed row at a cut-off page end is no row. Hidden rows
    count. ``invoice_no`` is the first cell's text (null for header rows) and
    ``url`` the first link's href. Register order is (page_id, row_pos).
    """
    rows = pages.select(
        "page_id",
        F.posexplode(F.regexp_extract_all("html", F.lit(doc.HTML_ROW), F.lit(1))).alias(
            "row_pos", "row_html"))
    return rows.select(
        "page_id",
        F.col("row_pos").cast("int").alias("row_pos"),
        doc.first_cell_text(F.col("row_html")).alias("invoice_no"),
        doc.html_text(F.col("row_html")).alias("row_text"),
        doc.first_link(F.col("row_html")).alias("url"),
    )


def url_file_names(register: DataFrame) -> DataFrame:
    """Distinct register links with the file name each implies."""
    urls = register.filter(F.col("url").isNotNull()).select("url").distinct()
    return urls.select("url", doc.url_file_name(F.col("url")).alias("url_file_name"))
