"""Personal data in texts, and the terms that give it away.

Addresses, IPs, card and phone numbers are found by their form. Hiding them is
not enough when a term in the same text says the same: a nickname that shares
every text with one phone number tells whose number it was. Co-occurrence in the
whole corpus measures this. With N different texts, a term t in n(t) of them, an
entity e in n(e) and both together in n(t, e), t reveals

    log(N n(t, e) / (n(t) n(e))) / log(N / n(e))

of the information in e: 0 if they are independent, 1 if t always implies e.
Terms at or above a threshold are marked in the documents that hold e. Copies of a
text count once, and terms count only where they stand outside personal data.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.llm.hash_filter import HashFilter
from quintal.llm.storage import RunTables
from quintal.llm.text_arrays import slices, text_bytes, word_hashes
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEAST_TEXTS = 3
PAIRS_AT_ONCE = 1 << 20
ANY = 0  # stands for all entities together
DISCLOSURE = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERMS = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from one @ to the next, so long runs of letters cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def find_base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, by start and then kind as in :data:`KINDS`."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def term_keys(terms: list[str]) -> np.ndarray:
    """The hashes of single terms, as :func:`word_hashes` gives them."""
    return word_hashes(*text_bytes(pa.array(terms, pa.string())), terms=True)[0].view(np.int64)


def _entities(text: str, spans: list[tuple[int, int, str]]) -> list[int]:
    """A 64-bit key for each different entity of a text, however it is written."""
    names = {text[a:b].lower() if kind in ("email", "ip") else _NOT_DIGITS.sub("", text[a:b]) for a, b, kind in spans}
    return [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little", signed=True) for n in sorted(names)]


def _hide(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with blanks in place of personal data and of terms that reach into it."""
    out, done = [], 0
    for start, end, _ in spans:
        if _TERMS.match(text, start):
            while start > done and _TERMS.match(text[start - 1]):
                start -= 1
        after = _TERMS.match(text, end) if _TERMS.match(text[end - 1]) else None
        start, end = max(start, done), max(after.end() if after else end, done)
        out += [text[done:start], " " * (end - start)]
        done = end
    return "".join(out) + text[done:]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            spans, entities = [], []
            for text in part.column("text").to_pylist():
                found = find_base_spans(text or "")
                spans.append([{"kind": k, "start": a, "end": b} for a, b, k in found])
                entities.append(_entities(text, found) if found else [])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"),
                 pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(entities, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "base", "entities"])


def _different_texts(rows: DataFrame, found: DataFrame) -> DataFrame:
    """One row for each text; only texts that may have copies are shuffled."""
    copied = HashFilter(found.groupBy("text_key").count().where("count > 1"), "text_key")
    if not copied:
        return rows
    return copied.leave_out(rows, "text_key").unionByName(copied.keep(rows, "text_key").dropDuplicates(["text_key"]))


def _free_terms(part: pa.RecordBatch) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """Each text's entities, the hashes of all terms outside personal data, and where each text's terms start."""
    entities, free = [], []
    for text in part.column("text").to_pylist():
        spans = find_base_spans(text or "")
        entities.append(_entities(text, spans) if spans else [])
        free.append((_hide(text, spans) if spans else text or "").lower())
    return entities, *word_hashes(*text_bytes(pa.array(free, pa.string())), terms=True)


def _pair_counts(texts: DataFrame, judged: HashFilter) -> DataFrame:
    """In how many texts each judged entity and each term stand together, summed up before the shuffle.

    Under the entity ``ANY`` each term has the number of texts with a judged entity that it stands in.
    """
    held = texts.sparkSession.sparkContext.broadcast(judged)

    def total(pairs: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        entity = np.repeat(np.array([e for e, _ in pairs], np.int64), [len(t) for _, t in pairs])
        term = np.concatenate([t for _, t in pairs]).view(np.int64)
        order = np.lexsort((term, entity))
        entity, term = entity[order], term[order]
        first = np.flatnonzero(np.append(True, (entity[1:] != entity[:-1]) | (term[1:] != term[:-1])))
        return pa.RecordBatch.from_arrays(
            [pa.array(entity[first]), pa.array(term[first]), pa.array(np.diff(first, append=len(entity)))], ["entity", "term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                entities, keys, first = _free_terms(part)
                for k, own in enumerate(entities):
                    own = np.array(own, np.int64)
                    own = own[held.value.may_hold(own)].tolist()
                    terms = np.unique(keys[first[k]:first[k + 1]]) if own else keys[:0]
                    for entity in [ANY, *own] if len(terms) else ():
                        pairs.append((entity, terms))
                        size += len(terms)
                        if size >= PAIRS_AT_ONCE:
                            yield total(pairs)
                            pairs, size = [], 0
        if pairs:
            yield total(pairs)

    return (texts.select("text").mapInArrow(count, "entity long, term long, n long")
            .groupBy("entity", "term").agg(F.sum("n").alias("n_both")))


def _term_counts(texts: DataFrame, wanted: HashFilter) -> DataFrame:
    """In how many texts each wanted term stands."""
    held = texts.sparkSession.sparkContext.broadcast(wanted)

    def total(terms: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(terms).view(np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                _, keys, first = _free_terms(part)
                at = np.flatnonzero(held.value.may_hold(keys))
                of = np.searchsorted(first, at, side="right")
                order = np.lexsort((of, keys[at]))
                term, of = keys[at][order], of[order]
                terms.append(term[np.append(True, (term[1:] != term[:-1]) | (of[1:] != of[:-1]))[:len(term)]])
                size += len(terms[-1])
                if size >= PAIRS_AT_ONCE:
                    yield total(terms)
                    terms, size = [], 0
        if size:
            yield total(terms)

    return texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def find_personal_data(docs: DataFrame, tables: RunTables, disclosure: float = DISCLOSURE,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data and of the terms that reveal it, for every document.

    Returns ``doc_id, text_key`` (a hash of the text, which with the id names
    the row), ``base`` and ``revealing``, both arrays of kind, start and end in
    code points. Null and empty texts have none. Only terms that share at least
    ``LEAST_TEXTS`` different texts with an entity are judged, so copies of one
    text prove nothing.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key"))
    found = tables.store(
        rows.mapInArrow(_scan, f"doc_id long, text_key long, base {SPANS}, entities array<long>"), "base")
    none = F.array().cast(SPANS)
    unmarked = found.select("doc_id", "text_key", "base", none.alias("revealing"))
    total = found.select("text_key").distinct().count()
    held = found.select("text_key", F.explode("entities").alias("entity"))
    per_entity = tables.store(  # an entity in every text has nothing left to reveal
        held.distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
        .where((F.col("n_entity") >= LEAST_TEXTS) & (F.col("n_entity") < total)), "entities")
    judged = HashFilter(per_entity, "entity")
    if not judged:
        return unmarked

    texts = _different_texts(rows, found)
    holders = HashFilter(judged.keep(held, "entity"), "text_key")
    counts = tables.store(
        _pair_counts(holders.keep(texts, "text_key"), judged).where(F.col("n_both") >= LEAST_TEXTS), "counts")
    n = F.lit(float(total))

    def share(n_term: str) -> F.Column:
        return F.log(n * F.col("n_both") / (F.col(n_term) * F.col("n_entity"))) / F.log(n / F.col("n_entity"))

    # A term stands in at least the texts seen here, so a share too small already stays so over all texts.
    seen = counts.where(F.col("entity") == ANY).select("term", F.col("n_both").alias("n_seen"))
    pairs = tables.store(counts.where(F.col("entity") != ANY).join(per_entity, "entity").join(seen, "term")
                         .where(share("n_seen") >= disclosure), "pairs")
    wanted = HashFilter(pairs, "term")
    if not wanted:
        return unmarked

    revealing = tables.store(
        pairs.join(_term_counts(texts, wanted), "term").where(share("n_term") >= disclosure)
        .groupBy("entity").agg(F.collect_set("term").alias("terms")), "revealing")
    marked = tables.store(
        found.select("doc_id", "text_key", F.explode("entities").alias("entity")).distinct().join(revealing, "entity")
        .groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "marked")
    spans = (HashFilter(marked, "text_key").keep(rows, "text_key").dropDuplicates(["doc_id", "text_key"])
             .join(marked.withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "key"),
                   F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
             .select(F.col("id"), F.col("key"), _term_spans("text", "terms").alias("terms_found")))
    same = found["doc_id"].eqNullSafe(spans["id"]) & (found["text_key"] == spans["key"])
    return found.join(spans, same, "left").select(
        "doc_id", "text_key", "base", F.coalesce("terms_found", none).alias("revealing"))


def _term_spans(text: str, terms: str) -> F.Column:
    """Where the given terms stand in each whole text, outside its personal data."""
    @F.pandas_udf(SPANS)
    def find(texts: pd.Series, terms: pd.Series) -> pd.Series:
        out = []
        for text, wanted in zip(texts, terms, strict=True):
            free = list(_TERMS.finditer(_hide(text, find_base_spans(text))))
            known = np.isin(term_keys([m[0].lower() for m in free]), wanted)
            out.append([{"kind": TERM, "start": free[k].start(), "end": free[k].end()} for k in np.flatnonzero(known)])
        return pd.Series(out)

    return find(text, terms)


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Put ``[kind]`` in place of each span; spans that touch the one before become part of it."""
    out, done = [], 0
    for start, end, kind in sorted(spans):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redacted_documents(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with their columns, the text without personal data and revealing terms."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None else redact(t, [(x["start"], x["end"], x["kind"]) for x in s])
                          for t, s in zip(texts, spans, strict=True)], dtype=object)

    spans = found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"),
                         F.concat("base", "revealing").alias("spans")).dropDuplicates(["id", "key"])
    whole = docs.select(F.struct("*").alias("doc"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("key"))
    clean = whole.join(spans, same, "left").withColumn("text", replace("text", "spans"))
    return clean.select(*[F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
