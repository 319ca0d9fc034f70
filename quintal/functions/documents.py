"""Expressions over ERP register HTML, document links and document text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quintal.functions.text import customer_slug, strip_or_null

# One table row: a <tr> start tag up to the first closing </tr>.
HTML_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
# The first cell of a row, closed by </td>, the next cell or the end of the row.
HTML_FIRST_CELL = r"(?is)<td\b[^>]*>(.*?)(?:</td>|<td\b|$)"
# The first anchor start tag of a row.
HTML_FIRST_ANCHOR = r"(?is)<a\b[^>]*>"
# The href attribute inside one start tag, quoted or bare.
HTML_HREF = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
# Customer-name patterns on an invoice's first page: the accented label first,
# then the plain one. Case is ignored (Unicode-aware), the name may span lines.
NAME_PATTERNS = (
    r"(?isU)Nombre o razón\s+(.+?)\s+RUC[:\s]",
    r"(?isU)Nombre o razon\s+(.+?)\s+RUC[:\s]",
)
# Page separator in fetched document bodies.
PAGE_BREAK = "\f"


def decode_entities(c: Column) -> Column:
    """Decode the HTML entities the register uses; &amp; last so nothing decodes twice."""
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"),
                         ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def html_text(fragment: Column) -> Column:
    """Plain text of an HTML fragment: tags as spaces, entities decoded, spaces collapsed."""
    s = F.regexp_replace(fragment, r"<[^>]*>", " ")
    s = decode_entities(s)
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.trim(s)


def first_cell_text(row_html: Column) -> Column:
    """Cleaned text of a row's first <td>, null when the row has none."""
    return F.when(
        F.regexp_like(row_html, F.lit(r"(?is)<td\b")),
        html_text(F.regexp_extract(row_html, HTML_FIRST_CELL, 1)),
    )


def first_link(row_html: Column) -> Column:
    """href of the row's first <a> tag with &amp; decoded, null when absent."""
    tag = F.regexp_extract(row_html, HTML_FIRST_ANCHOR, 0)
    href = F.coalesce(
        F.nullif(F.regexp_extract(tag, HTML_HREF, 1), F.lit("")),
        F.nullif(F.regexp_extract(tag, HTML_HREF, 2), F.lit("")),
        F.nullif(F.regexp_extract(tag, HTML_HREF, 3), F.lit("")),
    )
    has_href = F.regexp_like(tag, F.lit(HTML_HREF))
    return F.when(has_href, F.coalesce(F.replace(href, F.lit("&amp;"), F.lit("&")), F.lit("")))


def url_file_name(url: Column) -> Column:
    """File name a link implies: text after the last '/', cut at the first '?', stripped.

    '.pdf' is appended unless the name already ends in it (any case); '#' is
    not special, so a.pdf#p2 becomes a.pdf#p2.pdf.
    """
    name = strip_or_null(F.substring_index(F.substring_index(url, "/", -1), "?", 1))
    return F.when(F.lower(name).endswith(".pdf"), name).otherwise(F.concat(name, F.lit(".pdf")))


def is_pdf_url(url: Column) -> Column:
    """The lower-cased URL contains '.pdf' anywhere."""
    return F.coalesce(F.lower(url).contains(".pdf"), F.lit(False))


def first_page(content: Column) -> Column:
    """Text of page 1 of a document body, null when unreadable or blank.

    The body must be non-empty valid UTF-8; page 1 ends at the first form feed.
    """
    text = content.cast("string")
    page = F.substring_index(text, PAGE_BREAK, 1)
    readable = content.isNotNull() & (F.length(content) > 0) & F.is_valid_utf8(text)
    return F.when(readable & ~F.regexp_like(page, F.lit(r"(?U)^\s*$")), page)


def page_count(content: Column) -> Column:
    """Form feeds plus one, for a readable body."""
    return F.size(F.split(content.cast("string"), PAGE_BREAK, -1)).cast("int")


def customer_name(page_text: Column) -> Column:
    """Customer name after the name label, trimmed; the first non-empty of the patterns."""
    captures = [F.nullif(strip_or_null(F.regexp_extract(page_text, p, 1)), F.lit(""))
                for p in NAME_PATTERNS]
    return F.coalesce(*captures)


def document_slug(page_text: Column) -> Column:
    """File-name slug of the customer named on a first page."""
    return customer_slug(customer_name(page_text))
