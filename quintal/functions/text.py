"""Text cleaning expressions shared by the ledger and the invoice collector."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace at either end of a value (Java regex, Unicode classes on).
EDGE_WS = r"(?U)^\s+|\s+$"
# The Unicode White_Space characters, for trimming without a regex.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A run of hyphens and Unicode whitespace, merged into one space in customer keys.
KEY_SEP = r"(?U)[\s-]+"
# Characters removed from customer names before they become part of a file name.
SLUG_DROP = r"""[\\/:*?"<>|.,()'’]"""
# Seller values that mean "no seller recorded", compared in lower case.
NO_SELLER = ("", "sin dato")


def strip_text(c: Column) -> Column:
    """Value as text without Unicode edge whitespace; null becomes ''."""
    return F.btrim(F.coalesce(c.cast("string"), F.lit("")), F.lit(WHITESPACE))


def strip_or_null(c: Column) -> Column:
    """Like :func:`strip_text` but keeps null as null."""
    return F.btrim(c.cast("string"), F.lit(WHITESPACE))


def customer_key(customer: Column) -> Column:
    """Grouping key of a cleaned customer name.

    Hyphen/whitespace runs become one space, edges are trimmed and the result is
    upper-cased. Accents and other punctuation stay, so the rule is idempotent.
    """
    return F.upper(F.trim(F.regexp_replace(F.coalesce(customer, F.lit("")), KEY_SEP, " ")))


def is_real_seller(seller: Column) -> Column:
    """True for a cleaned seller that is neither blank nor 'sin dato' (any case)."""
    return ~F.lower(seller).isin(*NO_SELLER)


def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database at import time, so ``translate`` can drop
    accents on the JVM without a Python UDF.
    """
    src: list[str] = []
    dst: list[str] = []
    for cp in range(0xA0, 0x30000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF or unicodedata.category(ch) == "Mn":
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def _several_letters() -> dict[str, str]:
    """Characters that decompose into several letters, such as Hangul syllables, with these letters."""
    found = {}
    for cp in (*range(0xA0, 0xD800), *range(0xE000, 0x30000)):
        decomposed = unicodedata.normalize("NFD", chr(cp))
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) > 1:
            found[chr(cp)] = base
    return found


def _letter_tables(several: dict[str, str]) -> list[tuple[str, str]]:
    """For each place in a decomposition the arguments of ``translate`` that give its letter, or nothing."""
    tables = []
    for place in range(max(map(len, several.values()))):
        longer = [c for c, base in several.items() if len(base) > place]
        shorter = [c for c, base in several.items() if len(base) <= place]
        tables.append(("".join(longer + shorter), "".join(several[c][place] for c in longer)))
    return tables


def _class_of(characters: dict[str, str]) -> str:
    """A regex class of the characters, with neighbours written as ranges."""
    ranges: list[list[int]] = []
    for code in sorted(map(ord, characters)):
        if ranges and code == ranges[-1][1] + 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return "[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges) + "]"


_ACCENTED, _UNACCENTED = _accent_table()
_SEVERAL = _several_letters()
_LETTER_TABLES = _letter_tables(_SEVERAL)
_HAS_SEVERAL = _class_of(_SEVERAL)


def drop_accents(c: Column) -> Column:
    """Canonical decomposition with combining marks removed.

    Only texts with characters that decompose into several letters are taken
    apart character by character.
    """
    plain = F.regexp_replace(F.translate(c, _ACCENTED, _UNACCENTED), r"\p{Mn}+", "")
    apart = F.transform(F.split(plain, ""), lambda ch: F.when(
        ch.rlike(_HAS_SEVERAL), F.concat(*[F.translate(ch, src, dst) for src, dst in _LETTER_TABLES])).otherwise(ch))
    return F.when(plain.rlike(_HAS_SEVERAL), F.array_join(apart, "")).otherwise(plain)


def customer_slug(name: Column) -> Column:
    """File-name-safe customer name: CAFE_NANDU_CENTRO_SA.

    Upper-cased, accents dropped, SLUG_DROP characters deleted, whitespace runs
    turned into '_', '_' runs collapsed and trimmed. Hyphens and '&' stay.
    Empty results are null.
    """
    s = drop_accents(F.upper(strip_or_null(name)))
    s = F.regexp_replace(s, SLUG_DROP, "")
    s = F.regexp_replace(s, r"(?U)\s+", "_")
    s = F.regexp_replace(s, r"_+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.nullif(s, F.lit(""))
