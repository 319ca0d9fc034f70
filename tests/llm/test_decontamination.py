"""Benchmark search against plain edit distances. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np

from quintal.llm import decontamination

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def fewest_edits(passage: str, text: str) -> int:
    """Edits between the passage and the nearest part of the text, by the whole table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, start=1):
        new = [i]
        for j, other in enumerate(text, start=1):
            new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def edited(rnd: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = rnd.randrange(len(text))
        text = text[:at] + rnd.choice(["", rnd.choice(LETTERS), text[at] + rnd.choice(LETTERS)]) + text[at + 1:]
    return text


def test_hits_equal_those_of_the_whole_table():
    rnd = random.Random(4)

    def letters(n):
        return "".join(rnd.choices(LETTERS, k=n))

    items = [letters(rnd.randrange(24, 90)) for _ in range(8)]
    items += [items[0][:30] + letters(20), items[1][:20] + items[2][:20]]
    texts = [letters(40) + edited(rnd, rnd.choice(items), rnd.randrange(8)) + letters(rnd.randrange(40)) for _ in range(50)]
    texts += [items[3], items[4][3:], edited(rnd, items[5], 2) * 3, ""]
    probes = decontamination.Probes.of(list(enumerate(items)))
    hits = 0
    for text in texts:
        wanted = {k: n for k, item in enumerate(items) if (n := fewest_edits(item, text)) <= probes.edits[k]}
        found = {h["item_id"]: h["edits"] for h in probes.search(np.frombuffer(text.encode(), np.uint8))}
        assert found == wanted
        hits += len(found)
    assert hits > 20


def test_an_opening_that_many_items_share_is_soon_searched():
    rnd = random.Random(1)

    def words(n):
        return " ".join("".join(rnd.choices(LETTERS, k=rnd.randrange(3, 9))) for _ in range(n))

    opening = "which of the following statements about the passage above is true "
    items = [(k, opening + words(12)) for k in range(500)]
    probes = decontamination.Probes.of(items)
    text = " ".join(opening + words(1) for _ in range(20)) + " " + items[77][1]
    began = time.monotonic()
    assert [h["item_id"] for h in probes.search(np.frombuffer(text.encode(), np.uint8))] == [77]
    assert time.monotonic() - began < 10  # one by one, the alignments take far longer
