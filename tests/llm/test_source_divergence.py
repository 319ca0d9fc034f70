"""Distances between sources against a direct computation over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from quintal.llm import source_divergence
from quintal.llm.storage import RunTables

SCHEMA = "text string, lang string, source string, term string, n long"
WORDS = ["Apple", "berry", "cát", "dog1egg", "fig", "gum-hat", "İce", "日本", "jam", "kit"]


def directly(rows: list[tuple], least: int) -> set[tuple]:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for g, s in groups if g == lang]

        def prices(count: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        own, usual = prices(counts[lang, source]), prices(sum((counts[lang, s] for s in sources), Counter()))
        pairs = []
        for s in sources:
            q = prices(counts[lang, s])
            pairs += [(sum((own[t] - q[t]) ** 2 // (own[t] + q[t]) for t in kept), s)] if s != source else []
        terms = [((own[t] - usual[t]) ** 2 // (own[t] + usual[t]), t) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
        for part, found, top in (("pair", pairs, None), ("term", terms, 10)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(found[:top], 1)}
    return out


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    found = source_divergence.audit_sources(docs, RunTables(spark, "test"), least_docs=3).collect()
    assert {tuple(r) for r in found} == directly(rows, 3)
    assert len(found) == len(directly(rows, 3))


def test_distances_equal_a_direct_computation(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(" ".join(draw.choices(WORDS, k=draw.randrange(40))), draw.choice(["aa", "bb"]), f"s{min(draw.randrange(12), 7)}") for _ in range(150)]
    rows += [(None, "aa", "s1"), ("jam " * 9000, "aa", "s2"), ("fig", None, None), ("", "cc", "empty"), (None, "cc", "null"),
             ("123 --", "dd", "alone"), ("kit", "aa", "S1"), *[("jam jam fig", "bb", None)] * 3]
    check(spark, rows)
    monkeypatch.setattr(source_divergence, "SOURCES_A_BLOCK", 3)
    monkeypatch.setattr(source_divergence, "CELLS_A_TASK", 20)
    check(spark, rows)


def test_no_documents_no_rows(spark):
    check(spark, [])


def test_joint_tables_price_every_pair():
    draw = np.random.default_rng(1)
    left, right = draw.integers(1, 9, (100, 4)), draw.integers(1, 10**9, (100, 3))
    want = [[sum((int(p) - int(q)) ** 2 // (int(p) + int(q)) for p, q in zip(a, b, strict=True)) for b in right.T] for a in left.T]
    assert source_divergence.price_pairs(left, right).tolist() == want
