"""Ids from remembered words equal those of whole texts."""

from __future__ import annotations

import os
import pickle

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quintal.llm import word_ids

with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
    ENCODER = word_ids.WordTokenizer(file.read())
ODD = ["it's", "'s", "--'ll", "x''s", "<|endoftext|>b", "a|b", "<|ENDOFTEXT|>", "2nd", "é", "≠", "İx", "ΑΣ.", "日本!", "a\x1cb", "\x00", "ﬁn", "...", "A1b2", "Å", "don'tell"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*ODD, " ", "\n", "the", " "]) | st.text(max_size=4), max_size=9).map("".join), max_size=6))
def test_ids_equal_those_of_whole_texts(texts):
    ids, first = ENCODER.encode(pa.array([*texts, None], pa.string()))
    want = [e.ids for e in ENCODER.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:], strict=False)] == [*want, []]


def test_forgetting_changes_nothing(monkeypatch):
    column = pa.array([f"word{k} and {'more ' * k}" for k in range(200)])
    before = ENCODER.encode(column)[0].tolist()
    monkeypatch.setattr(word_ids, "KEPT_IDS", 10)
    assert [ENCODER.encode(column)[0].tolist() for _ in range(3)] == [before] * 3


def test_a_sent_tokenizer_gives_the_same_ids():
    column = pa.array(["some words, some more", None, "it's 2nd"])
    assert pickle.loads(pickle.dumps(ENCODER)).encode(column)[0].tolist() == ENCODER.encode(column)[0].tolist()
