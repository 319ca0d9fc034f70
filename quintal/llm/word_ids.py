"""Token ids of many texts at once, encoding each distinct word once.

For tokenizers that drop white space, a text's ids are those of its words in a
row. Words are also parted where letters meet punctuation or digits, as no token
holds both. Words repeat, so the ids of those seen last are remembered, and new
words go to the tokenizer many at a time.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from quintal.llm.text_arrays import find_words, text_bytes
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

SLOTS = 1 << 22
KEPT_IDS = 4 << 20
WORDS_A_CALL = 1000


def _kinds() -> np.ndarray:
    """For each byte: 1 for ASCII letters, 2 for other visible ASCII, 0 for the rest.

    The bar is left out because it stands inside special tokens.
    """
    kinds = np.zeros(256, np.uint8)
    for code in range(0x21, 0x7F):
        kinds[code] = 1 if chr(code).isalpha() else 2
    kinds[ord("|")] = 0
    return kinds


def _seams(data: np.ndarray) -> np.ndarray:
    """Where letters meet other characters; an apostrophe stays with the letters after it, as in contractions."""
    kind = _kinds()[data]
    return np.flatnonzero((kind[1:] + kind[:-1] == 3) & (data[:-1] != ord("'"))) + 1


class WordTokenizer:
    """Encodes columns of texts with a tokenizer given as its JSON text.

    Its pre-tokenizer has to drop white space and part ASCII letters from other ASCII
    characters, except in contractions such as ``'s``. A word's slot holds the last
    word that fell into it, and all are forgotten when their ids fill ``KEPT_IDS``,
    so memory stays below about 100 MB for any corpus.

    Broadcast one to encode in tasks: a Python worker then loads it once and goes on
    with the words it remembers in its next tasks. Only the JSON text is sent.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer_json = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def __reduce__(self) -> tuple:
        return WordTokenizer, (self.tokenizer_json,)

    def forget(self) -> None:
        self.hashes = np.zeros(SLOTS, np.uint64)
        self.starts, self.counts = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start, with the total at the end.

        Null texts are empty. Texts are encoded whole, without special tokens around them.
        """
        data, offsets = text_bytes(column)
        hashes, starts, ends = find_words(data, np.concatenate((offsets, _seams(data))), fold=False)
        if self.used > KEPT_IDS:
            self.forget()
        slots = (hashes >> np.uint64(20)).astype(np.int64) % SLOTS
        first, counts = self.starts[slots].astype(np.int64), self.counts[slots]
        new = np.flatnonzero((self.hashes[slots] != hashes) | (counts == 0))
        if len(new):
            _, chosen, of = np.unique(hashes[new], return_index=True, return_inverse=True)
            words = new[chosen]
            found, sizes = self._encode_words(data, starts[words], ends[words])
            places = self._remember(found) + np.cumsum(sizes) - sizes
            first[new], counts[new] = places[of], sizes[of]
            self.hashes[slots[words]], self.starts[slots[words]], self.counts[slots[words]] = hashes[words], places, sizes
        before = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        ids = self.ids[np.repeat(first - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each has."""
        body = data.tobytes()
        words = [body[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        lines = [words[k:k + WORDS_A_CALL] for k in range(0, len(words), WORDS_A_CALL)]
        encoded = self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)
        ids, sizes = [], []
        for line, found in zip(lines, encoded, strict=True):
            ids.append(np.array(found.ids, np.uint32))
            places = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
            after = np.cumsum([len(w) + 1 for w in line])  # where the next word starts
            sizes.append(np.diff(np.searchsorted(places, after), prepend=0))
        return np.concatenate(ids), np.concatenate(sizes).astype(np.int32)

    def _remember(self, ids: np.ndarray) -> int:
        """Add ids to those kept; returns where they start."""
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate((self.ids[:start], np.zeros(2 * self.used - start, np.uint32)))
        self.ids[start:self.used] = ids
        return start
