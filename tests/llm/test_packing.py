"""Packed sequences: every token once, no gaps, and close to the fewest sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quintal.llm import packing
from quintal.llm.storage import RunTables


def check_places(lengths: np.ndarray, capacity: int) -> int:
    sequence, offset = packing.place_pieces(lengths, capacity)
    held = defaultdict(list)
    for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True):
        held[s].append((o, o + n))
    for spans in held.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
    return len(held)


@given(st.lists(st.integers(1, 30), max_size=60))
def test_places_have_no_gaps_or_overlaps(lengths):
    used = check_places(np.array(lengths, np.int64), 30)
    assert used <= 2 * sum(lengths) / 30 + 1


@pytest.mark.parametrize("seed", range(3))
def test_hardly_more_sequences_than_needed(seed):
    lengths = np.minimum(2048, np.random.default_rng(seed).lognormal(6, 1, 6000).astype(np.int64) + 1)
    assert check_places(lengths, 2048) <= 1.002 * lengths.sum() / 2048 + 1


def test_documents_come_back_from_their_sequences(spark, monkeypatch):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(2)
    texts = [None, "", "one", "many words " * 700, *(" ".join(draw.choices(["Ab1c", "dé,", "日本 x"], k=draw.randrange(90))) for _ in range(120))]
    rows = [(k or None, text, 5, "clash") for k, text in enumerate(texts)] + [(7, "twice", 1, ""), (7, "twice", 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, piece string")
    monkeypatch.setattr(packing, "PIECES_A_GROUP", 60)
    packed = packing.pack_pieces(packing.cut_documents(docs, file, 256, with_ids=True), RunTables(spark, "test"), 256)
    tokenizer = Tokenizer.from_file(file)
    want = sorted((i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, *_ in rows)
    whole, found = defaultdict(list), packed.collect()
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4")) and len(r["ids"]) == r["length"] for r in found)
    for r in sorted(found, key=lambda r: r["start"]):
        whole[r["doc_id"] or 0] += r["ids"]
    assert {k: sorted(v) for k, v in whole.items()} == {k: sorted(sum((w for i, w in want if i == k), [])) for k in whole}
    assert all(whole[i] == ids for i, ids in want if i != 7)
    sequences = packing.join_sequences(packed).collect()
    assert sum(len(r["ids"]) for r in sequences) == sum(len(ids) for _, ids in want)
    assert len(sequences) <= 1.1 * sum(len(ids) for _, ids in want) / 256  # groups this small fill less well
    assert all(r["ends"][-1] == len(r["ids"]) <= 256 for r in sequences)
    nothing = packing.pack_pieces(packing.cut_documents(docs.limit(0), file), RunTables(spark, "test"))
    assert nothing.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] and not nothing.count()
