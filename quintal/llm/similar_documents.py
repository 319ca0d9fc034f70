"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link if their sets of five-word shingles have a Jaccard similarity
of 0.8 or more; linked documents, directly or through others, form a component.

The join works with a token-group matrix. Sets that may have a partner are put
into groups whose members have a rare shingle in common; each group keeps the
union of its members' shingles. A set shares at most as many shingles with
any member as with the union, so this bound tells which groups to open; only
their members are compared one by one. Sets that a comparison with a few central
ones has already joined aren't compared again.

How the candidates stay few: a set of n shingles needs ceil(0.8 n) in common
with a partner, so some shingle among any n - ceil(0.8 n) + 1 of them is shared.
Taking the rarest ones, by counts over all documents, leaves out sets without a
partner before any pair is formed, and passages that many texts quote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.llm.hash_filter import HashFilter
from quintal.llm.storage import RunTables
from quintal.llm.text_arrays import mix, shingle_sets, slices
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

COUNTED_SHARE = 0.3
GROUP_MEMBERS = 64
PIVOTS = 3


def _needed(n: int) -> int:
    """Shingles that a set of ``n`` must share with a partner."""
    return (4 * n + 4) // 5


def _signature(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set."""
    high = mix(np.array([shingles.sum(dtype=np.uint64)]))[0]
    low = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)
    return int(high.view(np.int64)), int(low.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and signature of each text's set, with the shingles that are counted.

    Those are the ones with the lowest hashes: a fixed share of all shingles, or
    the whole set where that share is too small to hold the ones needed.
    """
    top = np.uint64(int(COUNTED_SHARE * 2**64))
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            counted, spare, signs = [], [], []
            for found in sets:
                low = found[:np.searchsorted(found, top)]
                prefix = len(found) - _needed(len(found)) + 1
                whole = len(low) < prefix
                counted.append(found if whole else low)
                spare.append(0 if whole else prefix - len(low))
                signs.append(_signature(found))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array([s[0] for s in signs], pa.int64()), pa.array([s[1] for s in signs], pa.int64()),
                 pa.array(spare, pa.int32()), _lists(counted)],
                ["doc_id", "text_key", "n", "high", "low", "spare", "counted"])


def _whole_sets(texts: DataFrame, wanted: HashFilter) -> DataFrame:
    """Signature and all shingles of the wanted sets, each at least once."""
    held = texts.sparkSession.sparkContext.broadcast(wanted)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = set()
            for part in slices(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text")) if len(s)]
                signs = [_signature(s) for s in sets]
                may = held.value.may_hold(np.array([low for _, low in signs], np.int64))
                new = [k for k in np.flatnonzero(may) if signs[k] not in done and not done.add(signs[k])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([signs[k][0] for k in new], pa.int64()), pa.array([signs[k][1] for k in new], pa.int64()),
                     _lists([sets[k] for k in new])], ["high", "low", "shingles"])

    return texts.select("text").mapInArrow(compute, "high long, low long, shingles array<long>")


def _rarest(listed: DataFrame) -> DataFrame:
    """The rarest shingles of each set, as many as hold one that any partner shares.

    ``listed`` has ``node, spare, shingle``; ``spare`` is that number less the
    shingles listed for the set. Shingles of one set only come first among the
    rarest: they take up places, but no partner has them, so they aren't returned.
    ``lone`` tells how many a set has of those, against its size, and ``rest`` how
    many of the listed ones aren't rarer than this one, itself included.
    """
    repeated = listed.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1")
    rarest = F.array_sort(F.collect_list(F.struct("rows", "shingle")))
    found = listed.join(repeated, "shingle").groupBy("node").agg(rarest.alias("found"), F.first("spare").alias("spare"))
    open_places = F.col("spare") + F.size("found")
    lone = F.round(-open_places / F.size("found"), 3)
    return found.where(open_places > 0).select(
        "node", lone.alias("lone"), F.size("found").alias("total"),
        F.posexplode(F.slice("found", F.lit(1), open_places)).alias("before", "f")).select(
        "node", "lone", "f.shingle", (F.col("total") - F.col("before")).cast("long").alias("rest"))


def _link(n_a: F.Column, a: F.Column, n_b: F.Column, b: F.Column) -> F.Column:
    """Whether two sets with their sizes link."""
    both = F.size(F.array_intersect(a, b)).cast("long")
    return (5 * n_a >= 4 * n_b) & (5 * n_b >= 4 * n_a) & (100 * both >= 80 * (n_a + n_b - both))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets that link."""
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    sizes = pairs.join(left.drop("s_a"), "a").join(right.drop("s_b"), "b").where(
        (5 * F.col("n_a") >= 4 * F.col("n_b")) & (5 * F.col("n_b") >= 4 * F.col("n_a")))
    return (sizes.select("a", "b").join(left, "a").join(right, "b")
            .where(_link(F.col("n_a"), F.col("s_a"), F.col("n_b"), F.col("s_b"))).select("a", "b"))


def connected_components(edges: DataFrame, tables: RunTables, name: str) -> DataFrame:
    """``node, label`` for every end of an edge (``a, b``); the label is the component's smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Every
    step is a minimum per node and a join, so a node may have any number of edges.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    seen, step = None, 0
    while True:
        edges = tables.store(edges, f"{name}_{step}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                edges.select("b", "b")).distinct()
        seen, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("m").alias("b")).where("a <> b").distinct())


def _pivot_pairs(rare: DataFrame) -> DataFrame:
    """Each set with the sets that stand for its rare shingles, ``PIVOTS`` a shingle.

    The first is the set with the fewest shingles of its own, most likely the
    text that the others were made from; the rest are drawn by hash.
    """
    turns = [F.min_by("node", F.struct("lone", F.xxhash64("node"))),
             *[F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(1, PIVOTS)]]
    pivots = rare.groupBy("shingle").agg(F.array_distinct(F.array(*turns)).alias("pivots"))
    return (rare.join(pivots, "shingle").select(F.col("node").alias("a"), "pivots").distinct()
            .select("a", F.explode("pivots").alias("b")).where("a <> b").distinct())


def _group_links(rare: DataFrame, labels: DataFrame, sets: DataFrame, tables: RunTables) -> DataFrame:
    """Links between sets of different components, found in the groups that the token-group matrix opens.

    A group stands in one row with its members and their union, so a set is
    compared with them in place and only links become rows.

    Sets of a and b shingles link with 4/9 (a + b) or more in common. All of those
    stand at or after the rarest one that both have, so a group is asked through
    a shingle only if that many are left there on both sides.
    """
    anchors = rare.groupBy("node").agg(F.min_by("shingle", F.xxhash64("shingle")).alias("anchor"))
    sizes = anchors.groupBy("anchor").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / GROUP_MEMBERS))
    members = tables.store(anchors.join(sizes, "anchor").join(labels, "node").join(sets.select("node", "n"), "node").select(
        "node", "label", "n", F.xxhash64("anchor", part).alias("group")), "members")
    placed = rare.select("node", "shingle", "rest").join(members, "node")
    split = placed.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    placed = tables.store(placed.join(split.select("shingle"), "shingle"), "placed")
    matrix = placed.groupBy("shingle", F.col("group").alias("opened")).agg(
        F.min("label").alias("low"), F.min("n").alias("least"), F.max("n").alias("most"),
        F.max(9 * F.col("rest") - 4 * F.col("n")).alias("reach"))
    asked = tables.store(placed.join(matrix, "shingle").where(
        "label > low AND 5 * n >= 4 * least AND 4 * n <= 5 * most AND 9 * rest >= 4 * (n + least) AND reach >= 4 * n").select("node", "label", "opened").distinct(), "asked")
    groups = (members.drop("n").join(asked.select(F.col("opened").alias("group")).distinct(), "group").join(sets, "node")
              .groupBy("group").agg(F.collect_list(F.struct("node", "label", "n", "shingles")).alias("held"))
              .withColumn("union", F.array_distinct(F.flatten("held.shingles"))))
    bound = F.size(F.array_intersect("shingles", "union"))
    opened = asked.join(sets, "node").join(groups, F.col("opened") == F.col("group")).where(5 * bound >= 4 * F.col("n"))
    found = F.filter("held", lambda m: (m["label"] < F.col("label")) & _link(
        F.col("n"), F.col("shingles"), m["n"], m["shingles"]))
    return opened.select(F.col("node").alias("a"), F.explode(F.transform(found, lambda m: m["node"])).alias("b"))


def find_similar_documents(docs: DataFrame, tables: RunTables, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of near-duplicates of every document.

    Returns ``doc_id, text_key`` (a hash of the text), ``n_shingles`` and
    ``component_id``, the smallest id in the component. A text with one to four
    words is one shingle; null and empty texts have no shingle and stay alone.
    Null ids don't name a component unless it has no other.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key"))
    rows = tables.store(texts.mapInArrow(
        _describe, "doc_id long, text_key long, n int, high long, low long, spare int, counted array<long>")
        .withColumn("node", F.monotonically_increasing_id()), "rows")
    distinct = tables.store(rows.where("n > 0").groupBy("high", "low").agg(
        F.min("node").alias("node"), F.min("doc_id").alias("first_id"), F.first("n").alias("n")), "distinct")

    listed = rows.select("node", "spare", F.explode("counted").alias("shingle"))
    kept = tables.store(_rarest(listed).select("node").distinct().join(distinct, "node"), "kept")
    wanted = HashFilter(kept, "low")
    if wanted:
        whole = _whole_sets(texts, wanted).groupBy("high", "low").agg(F.first("shingles").alias("shingles"))
        sets = tables.store(kept.join(whole, ["high", "low"]).select("node", "n", "shingles"), "sets")
        # All partners are among these sets, so counts over their whole sets judge them once more.
        spare = F.lit(1) - F.floor((4 * F.col("n") + 4) / 5)
        rare = tables.store(_rarest(sets.select("node", spare.cast("int").alias("spare"), F.explode("shingles").alias("shingle"))), "rare")
        links = tables.store(_linked(_pivot_pairs(rare), sets), "pivot_links")
        first = connected_components(links, tables, "pivots")
        labels = rare.select("node").distinct().join(first, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
        links = links.union(tables.store(_group_links(rare, labels, sets, tables), "group_links"))
        labels = connected_components(links, tables, "components")
        named = distinct.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        least = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
        named = named.join(least, "label")
    else:
        named = distinct.withColumn("component_id", F.col("first_id"))
    named = named.select("high", "low", "component_id")
    return rows.drop("counted").join(named, ["high", "low"], "left").select(
        "doc_id", "text_key", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
