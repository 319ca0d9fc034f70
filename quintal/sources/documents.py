"""Fetched invoice documents: profiles and first-page text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.functions import documents as doc


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per fetched URL: status, body size, readability and page count."""
    content = F.col("content")
    is_text = (F.coalesce(F.length(content), F.lit(0)) > 0) & F.coalesce(
        F.is_valid_utf8(content.cast("string")), F.lit(False))
    return documents.select(
        "url", "http_status",
        F.coalesce(F.length(content), F.lit(0)).cast("bigint").alias("n_bytes"),
        is_text.alias("is_text"),
        F.when(is_text, doc.page_count(content)).alias("pages"),
    )


def is_fetched(status) -> F.Column:
    """A 2xx response."""
    return status.between(200, 299)


def first_page_text(documents: DataFrame) -> DataFrame:
    """Text of page 1 of each successfully fetched document, null when unreadable."""
    ok = documents.filter(is_fetched(F.col("http_status")))
    return ok.select("url", doc.first_page(F.col("content")).alias("text"))


def extract_customer(first_pages: DataFrame) -> DataFrame:
    """Customer name after the name label, and its file-name slug, per document."""
    name = doc.customer_name(F.col("text"))
    return first_pages.select("url", name.alias("raw_name"),
                              doc.document_slug(F.col("text")).alias("slug"))
