"""How far the sources of a language differ in their use of words, exactly.

Every source of a language gives each common term a price: its smoothed share of
the source's words in billionths. Two prices p and q lie (p-q)^2 / (p+q) apart, and
two sources as far as all terms together.

A price depends only on how often the source has the term, its count level. So the
terms become rows of a one-hot matrix with a column for each source and level, and
the product of its transpose with it holds, for every two sources, how many terms
have which two levels. These joint tables are made in blocks of terms and sources
and priced cell by cell. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintal.llm.storage import RunTables
from quintal.llm.text_arrays import find_words, mix, slices, text_bytes
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

SCALE = 1_000_000_000
SOURCES_A_BLOCK = 32
TERMS_A_BLOCK = 32
CELLS_A_TASK = 200_000
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                    ("n", pa.int64()), ("docs", pa.int64())])


def _letters_only() -> np.ndarray:
    """For each byte what stands for it in terms: A-Z in lower case, and a space for ASCII without letters."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        table[code] = ord(chr(code).lower()) if chr(code).isalpha() else 0x20
    return table


def _take_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Some words of a byte array as an Arrow column."""
    before = np.concatenate(([0], np.cumsum(ends - starts)))
    body = data[np.repeat(starts - before[:-1], ends - starts) + np.arange(before[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(before.astype(np.int32)), pa.py_buffer(body))


def _count_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term of each (lang, source) in some documents."""
    data, offsets = text_bytes(rows.column("text"))
    data = _letters_only()[data]
    hashes, starts, ends = find_words(data, offsets, terms=True, fold=False)
    doc = np.repeat(np.arange(rows.num_rows), np.diff(np.searchsorted(starts, offsets)))
    source = rows.column("source").dictionary_encode().indices.to_numpy().astype(np.uint64)
    lang = rows.column("lang").dictionary_encode().indices.to_numpy().astype(np.uint64)
    keys = mix(hashes ^ mix((lang * np.uint64(rows.num_rows) + source + np.uint64(1)))[doc])
    order = np.argsort(keys, kind="stable")
    keys, doc = keys[order], doc[order]
    other_term = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
    other_doc = other_term | np.concatenate(([True], doc[1:] != doc[:-1]))[:len(keys)]
    first = np.flatnonzero(other_term)
    words = order[first]
    docs = np.add.reduceat(other_doc.astype(np.int64), first) if len(first) else first
    return pa.RecordBatch.from_arrays(
        [rows.column("lang").take(pa.array(doc[first])), rows.column("source").take(pa.array(doc[first])),
         _take_words(data, starts[words], ends[words]), pa.array(np.diff(first, append=len(keys))), pa.array(docs)],
        schema=COUNTS)


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of ``lang, source, text``: how often and in how many documents each term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_count_slice, slices(batch, "text"))

    counts = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _price(count: str | Column, total: str, terms: str) -> Column:
    """A term's smoothed share of all words in billionths, from 1; the decimals hold any count."""
    share = (F.lit(count) if isinstance(count, Column) else F.col(count)).cast("decimal(20,0)") + 2
    whole = F.col(total).cast("decimal(20,0)") + F.col(terms).cast("decimal(18,0)") * 2
    return F.call_function("div", share * F.lit(SCALE).cast("decimal(10,0)"), whole) + 1


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _one_hot(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator columns of each (source, level) of some terms, with the source and price of each column."""
    order = np.argsort(prices, axis=0, kind="stable")
    ranked = np.take_along_axis(prices, order, axis=0)
    other = np.concatenate((np.ones((1, prices.shape[1]), bool), ranked[1:] != ranked[:-1]))
    source, row = np.nonzero(other.T)
    column = np.empty(prices.shape, np.int64)
    np.put_along_axis(column, order, (np.cumsum(other.T) - 1).reshape(other.T.shape).T, axis=0)
    matrix = np.zeros((len(prices), len(source)), np.float32)
    np.put_along_axis(matrix, column, 1, axis=1)
    return matrix, source, ranked[row, source]


def price_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How far each source of ``left`` lies from each of ``right`` (both terms x sources, in prices).

    Terms are taken in blocks of similar frequency, in which a source has few levels.
    """
    out = np.zeros((left.shape[1], right.shape[1]), np.int64)
    order = np.argsort(left.sum(axis=1) + right.sum(axis=1), kind="stable")
    for start in range(0, len(order), TERMS_A_BLOCK):
        block = order[start:start + TERMS_A_BLOCK]
        a, source_a, price_a = _one_hot(left[block])
        b, source_b, price_b = _one_hot(right[block])
        joint = a.T @ b  # whole numbers up to the block's terms, which float32 holds exactly
        i, j = np.nonzero(joint)
        p, q = price_a[i], price_b[j]
        np.add.at(out, (source_a[i], source_b[j]), joint[i, j].astype(np.int64) * ((p - q) ** 2 // (p + q)))
    return out


def _price_blocks(sources: pa.Table, cells: pa.Table) -> pa.Table:
    """Joint tables of two blocks of sources over one task's terms, priced and summed."""
    names = ["lang", "one", "other", "apart", "seen"]
    if not cells.num_rows or not sources.num_rows:
        return pa.table({n: pa.array([], pa.string() if n == "lang" else pa.int64()) for n in names})
    number, unused = (sources.column(c).to_numpy() for c in ("number", "unused"))
    order = np.argsort(number)
    number, unused = number[order], unused[order]
    term = cells.column("term").combine_chunks().dictionary_encode()
    prices = np.tile(unused, (len(term.dictionary), 1))
    prices[term.indices.to_numpy(), np.searchsorted(number, cells.column("number").to_numpy())] = cells.column("price").to_numpy()
    first = number // SOURCES_A_BLOCK == sources.column("block")[0].as_py()
    second = number // SOURCES_A_BLOCK == sources.column("other_block")[0].as_py()
    apart = price_pairs(prices[:, first], prices[:, second])
    one, other = np.meshgrid(number[first], number[second], indexing="ij")
    return pa.table({"lang": pa.array([sources.column("lang")[0].as_py()] * apart.size, pa.string()),
                     "one": one.ravel(), "other": other.ravel(), "apart": apart.ravel(),
                     "seen": np.full(apart.size, len(prices))})


def _block_pairs(df: DataFrame) -> DataFrame:
    """Each row once for every two blocks of sources that its own block is one of."""
    own = F.floor(F.col("number") / SOURCES_A_BLOCK)
    partner = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / SOURCES_A_BLOCK)))
    return (df.withColumn("own", own).withColumn("partner", partner)
            .withColumn("block", F.least("own", "partner")).withColumn("other_block", F.greatest("own", "partner")))


def audit_sources(docs: DataFrame, tables: RunTables, least_docs: int = 10, top_terms: int = 10,
                  lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Rank each source's distance from the other sources of its language, and the terms it overuses.

    Terms are runs of letters (every character beyond ASCII counts as one) with A-Z
    in lower case; a language keeps those that ``least_docs`` of its documents hold.
    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has each other
    source as item. Part ``term`` has the ``top_terms`` terms that the source uses
    more than its language, with their distance from the language's price. Ranks
    start at 1 with the largest value; ties follow the items' bytes. Null texts,
    languages and sources count as empty, repeated rows as documents of their own.
    An empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    of_term = Window.partitionBy("lang", "term")
    kept = tables.store(
        count_terms(rows).withColumn("lang_docs", F.sum("docs").over(of_term)).withColumn("lang_n", F.sum("n").over(of_term))
        .withColumn("first", F.col("source") == F.min("source").over(of_term))
        .where(F.col("lang_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n", "first"), "terms")

    of_lang = Window.partitionBy("lang")
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.sum(F.col("first").cast("long")).alias("own_terms"))
    groups = tables.store(
        rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").na.fill(0, ["words", "own_terms"])
        .withColumn("terms", F.sum("own_terms").over(of_lang)).withColumn("lang_words", F.sum("words").over(of_lang))
        .withColumn("sources", F.count("*").over(of_lang))
        .withColumn("number", (F.row_number().over(of_lang.orderBy("source")) - 1).cast("long"))
        .withColumn("unused", F.when(F.col("terms") > 0, _price(F.lit(0), "words", "terms")))
        .select("lang", "source", "number", "sources", "terms", "words", "lang_words", "unused"), "sources")

    priced = kept.join(groups, ["lang", "source"]).withColumn("price", _price("n", "words", "terms"))
    tasks = 1 + kept.count() // CELLS_A_TASK
    keys = ["lang", "block", "other_block", "task"]
    cells = _block_pairs(priced).select(*keys[:3], F.pmod(F.xxhash64("term"), F.lit(tasks)).alias("task"), "term", "number", "price")
    sides = _block_pairs(groups.where("terms > 0")).select(
        *keys[:3], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))), "number", "unused")
    sides = sides.toDF(*keys, "number", "unused")
    sums = sides.groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInArrow(
        _price_blocks, "lang string, one long, other long, apart long, seen long")
    sums = sums.groupBy("lang", "one", "other").agg(F.sum("apart").alias("apart"), F.sum("seen").alias("seen"))

    one = groups.select("lang", "source", "terms", F.col("number").alias("a"), F.col("unused").alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("unused").alias("q"))
    both = one.join(other, "lang").where("a <> b").withColumns({"one": F.least("a", "b"), "other": F.greatest("a", "b")})
    # Terms that neither block of sources holds have no row above: both leave them unused.
    unseen = F.coalesce((F.col("terms") - F.coalesce("seen", F.lit(0))) * _apart("p", "q"), F.lit(0))
    pairs = both.join(sums, ["lang", "one", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("apart", F.lit(0)) + unseen).alias("value"))
    overused = (priced.withColumn("usual", _price("lang_n", "lang_words", "terms")).where("price > usual")
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        _apart("price", "usual").alias("value")))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(best_first))
            .unionByName(overused.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)))
