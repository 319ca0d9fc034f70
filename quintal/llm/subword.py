"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Byte-pair encoding joins neighbouring pieces, best merge first, until none is
left. With dropout each candidate merge is skipped if a keyed hash of its place
falls below the dropout rate. The key is the seed, the whole text and the word's
place in it, so a word varies from one place to the next, while a given seed
always gives a text the same segmentation. Without dropout the ids equal those of
the sentencepiece library.

Pieces never cross the start of a word, so many words are encoded at the same
time: every round makes the best merge of each word. Very long words go through an
agenda (a heap of candidates) one by one.

A worker remembers distinct words without dropout, with the merges that lead to
their ids. Where dropout skips none of these merges, it changes nothing: the best
merge is open at every step. All other words are merged anew at each place.

A model must leave texts unchanged before encoding (identity normalisation) and
have byte pieces; both are checked.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from quintal.llm.text_arrays import code_points, gather_lists, mix, slices
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

SPACE = 0x2581
OTHER = 1 << 20          # symbols from here on are characters without a piece
NEVER = np.int64(1 << 62)
STEP = np.uint64(0x9E3779B97F4A7C15)
AGENDA_LENGTH = 48
PLACES_AT_ONCE = 1 << 13
SLICE_BYTES = 2 << 20
KNOWN_POINTS = 8 << 20


@dataclass
class MergeTable:
    """What the model says about pairs of neighbouring pieces."""

    pieces: list[bytes]        # what each id stands for in a text
    characters: dict[int, int]  # code point -> symbol
    byte_ids: np.ndarray
    keys: np.ndarray           # left << 21 | right, sorted
    merged: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> MergeTable:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            proto.ParseFromString(file.read())
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model changes texts before encoding, so decoding can't restore them")
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(k) for k in range(size)]
        plain = [k for k in range(size) if not (
            model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        ids = {names[k]: k for k in plain}
        byte_ids = {int(names[k][3:5], 16): k for k in range(size) if model.is_byte(k)}
        if len(byte_ids) != 256:
            raise ValueError("the model has no piece for every byte, so some texts can't be restored")
        pieces = [names[k].replace("▁", " ").encode() if not model.is_byte(k) else
                  bytes([int(names[k][3:5], 16)]) for k in range(size)]
        levels = {s: r for r, s in enumerate(sorted({model.get_score(k) for k in plain}, reverse=True))}

        def symbol(part: str) -> int | None:
            return ids.get(part, OTHER + ord(part) if len(part) == 1 else None)

        found = []
        for name, k in ids.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    found.append((left << 21 | right, k, levels[model.get_score(k)]))
        keys, merged, ranks = np.array(sorted(found), np.int64).reshape(-1, 3).T
        return cls(pieces, {ord(n): k for n, k in ids.items() if len(n) == 1},
                   np.array([byte_ids[b] for b in range(256)], np.int32), keys.copy(), merged.astype(np.int32), ranks.copy())

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (or NEVER) and result of merging each pair."""
        if not hasattr(self, "slots"):
            self.slots = np.zeros(1 << 21, np.int32)
            self.shared = np.zeros(1 << 21, bool)
            cells, n = np.unique(self._cell(self.keys), return_counts=True)
            self.shared[cells[n > 1]] = True
            self.slots[self._cell(self.keys)] = np.arange(len(self.keys))
        keys = left.astype(np.int64) << 21 | right
        cells = self._cell(keys)
        at = self.slots[cells]
        again = np.flatnonzero(self.shared[cells])
        at[again] = np.minimum(np.searchsorted(self.keys, keys[again]), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), self.merged[at]

    @staticmethod
    def _cell(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)


def _merge_place(start: np.ndarray, middle: np.ndarray, end: np.ndarray, bits: int = 21) -> np.ndarray:
    """One number for the merge of [start, middle) with [middle, end), each below 2**bits."""
    return (start.astype(np.int64) << 2 * bits) | (middle.astype(np.int64) << bits) | end


def _skipped(word: np.ndarray, merge: np.ndarray, rate: float) -> np.ndarray:
    """Whether dropout skips the merge at this place in a word with this key."""
    return mix(word + (merge.astype(np.uint64) + np.uint64(1)) * STEP) < np.uint64(int(rate * 2**64))


def gather_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans of ``values`` one after the other."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class KnownWords:
    """Words encoded before: their hashes in order, and their code points, ids and merges as they came."""

    def __init__(self):
        self.keys, self.entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.points, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.merges, self.steps = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def find(self, keys: np.ndarray, points: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The entry of each word (its hash, and where it stands in ``points``), or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = np.where(self.keys[at] == keys, self.entries[at], -1)
        found[self.sizes[found] != sizes] = -1
        hits = np.flatnonzero(found >= 0)
        if len(hits):
            known, first = gather_lists(self.points, self.sizes, found[hits])
            other = known != gather_spans(points, words[hits], sizes[hits])
            found[hits[np.logical_or.reduceat(other, first[:-1])]] = -1
        return found

    def add(self, keys: np.ndarray, points: np.ndarray, sizes: np.ndarray, ids: np.ndarray, counts: np.ndarray,
            merges: np.ndarray, steps: np.ndarray) -> None:
        """Remember words; ``points``, ``ids`` and ``merges`` hold theirs one after the other."""
        if len(self.points) + len(points) > KNOWN_POINTS:
            self.__init__()
        order = np.argsort(keys, kind="stable")
        at = np.searchsorted(self.keys, keys[order])
        self.entries = np.insert(self.entries, at, order + len(self.sizes))
        self.keys = np.insert(self.keys, at, keys[order])
        self.points, self.sizes = np.append(self.points, points), np.append(self.sizes, sizes)
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        self.merges, self.steps = np.append(self.merges, merges), np.append(self.steps, steps)


class MergeDropout:
    """Encodes columns of texts; ``seed`` picks the segmentation, ``rate`` 0 gives the best merges only."""

    def __init__(self, table: MergeTable, rate: float = 0.1, seed: int = 0):
        if not 0 <= rate < 1:
            raise ValueError("rate must be at least 0 and below 1")
        self.table, self.rate, self.seed = table, rate, seed

    def _symbols(self, points: np.ndarray) -> np.ndarray:
        if not hasattr(self, "plane"):
            self.plane = np.arange(OTHER, OTHER + (1 << 16), dtype=np.int32)
            for point, symbol in self.table.characters.items():
                if point < 1 << 16:
                    self.plane[point] = symbol
            self.plane[ord(" ")] = self.table.characters.get(SPACE, OTHER + ord(" "))
            self.plane[SPACE] = OTHER + SPACE  # the mark itself in a text is spelt in bytes
        high = points >= 1 << 16
        symbols = self.plane[np.where(high, 0, points)]
        for k in np.flatnonzero(high):
            symbols[k] = self.table.characters.get(int(points[k]), OTHER + int(points[k]))
        return symbols

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of every text; null and empty texts have none."""
        points, offsets = code_points(column)
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(offsets), np.int32)), pa.array([], pa.int32()))
        # Every text gets a space in front, as the model expects.
        firsts = offsets[full] + np.arange(len(full))
        points = np.insert(points, offsets[full], ord(" "))
        blank = points == ord(" ")
        begins = blank & ~np.concatenate(([False], blank[:-1]))
        begins[firsts] = True
        words = np.flatnonzero(begins)
        sizes = np.diff(words, append=len(points))
        keys = self._word_keys(points, words, sizes)
        short = np.flatnonzero(sizes <= AGENDA_LENGTH) if self.rate else np.arange(len(words))
        _, chosen, of = np.unique(keys[short], return_index=True, return_inverse=True)
        chosen = short[chosen]
        first = gather_spans(points, words[chosen][of], sizes[short]) if np.array_equal(sizes[chosen][of], sizes[short]) else None
        if first is None or not np.array_equal(first, gather_spans(points, words[short], sizes[short])):
            chosen, of = short, np.arange(len(short))  # two words with one hash
        ids, counts, merges, steps = self._recall_words(points, words[chosen], sizes[chosen], keys[chosen])
        entry = np.full(len(words), -1)
        entry[short] = of
        if self.rate:
            places = self._place_keys(keys, words, firsts)
            entry[short[self._changed(places[short], merges, steps, of)]] = -1
            varied = np.flatnonzero(entry < 0)
            entry[varied] = np.arange(len(varied)) + len(counts)
            parts = [(ids, counts)]
            for k in range(0, len(varied), PLACES_AT_ONCE):
                some = varied[k:k + PLACES_AT_ONCE]
                parts.append(self._encode_words(points, words[some], sizes[some], places[some])[:2])
            ids, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        out, total = gather_lists(ids, counts, entry)
        ends = np.zeros(len(offsets), np.int64)
        ends[full + 1] = total[np.searchsorted(words, np.append(firsts[1:], len(points)))]
        return pa.ListArray.from_arrays(pa.array(np.maximum.accumulate(ends).astype(np.int32)), pa.array(out))

    def _word_keys(self, points: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A hash of each word's characters."""
        place = (np.arange(len(points)) - np.repeat(words, sizes)).astype(np.uint64)
        return mix(np.add.reduceat(mix(points.astype(np.uint64) + (place << np.uint64(32))), words))

    def _place_keys(self, keys: np.ndarray, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """A hash of the seed, the whole text and the word's place in it, for each word."""
        begin = np.searchsorted(words, firsts)
        sizes = np.diff(begin, append=len(words))
        place = (np.arange(len(words)) - np.repeat(begin, sizes)).astype(np.uint64) * STEP
        texts = mix(np.add.reduceat(mix(keys + place), begin) + mix(np.array([self.seed + 1], np.uint64)))
        return mix(np.repeat(texts, sizes) + place)

    def _changed(self, places: np.ndarray, merges: np.ndarray, steps: np.ndarray, of: np.ndarray) -> np.ndarray:
        """The words, by their place keys, in which dropout skips one of the merges made without it."""
        found = []
        for k in range(0, len(of), PLACES_AT_ONCE):
            some = of[k:k + PLACES_AT_ONCE]
            word = np.repeat(np.arange(k, k + len(some)), steps[some])
            found.append(word[_skipped(places[word], gather_lists(merges, steps, some)[0], self.rate)])
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def _recall_words(self, points: np.ndarray, words: np.ndarray, sizes: np.ndarray,
                      keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`_encode_words` without dropout, which gets only words that aren't remembered."""
        if not hasattr(self, "known"):
            self.known = KnownWords()
        known = self.known
        entries = known.find(keys, points, words, sizes)
        old, new = np.flatnonzero(entries >= 0), np.flatnonzero(entries < 0)
        ids, counts = gather_lists(known.ids, known.counts, entries[old])[0], known.counts[entries[old]]
        merges, steps = gather_lists(known.merges, known.steps, entries[old])[0], known.steps[entries[old]]
        if len(new):
            new_ids, new_counts, new_merges, new_steps = self._encode_words(points, words[new], sizes[new])
            short = np.flatnonzero(sizes[new] <= AGENDA_LENGTH)
            known.add(keys[new][short], gather_spans(points, words[new][short], sizes[new][short]), sizes[new][short],
                      gather_lists(new_ids, new_counts, short)[0], new_counts[short], new_merges, new_steps[short])
            ids, counts = np.append(ids, new_ids), np.append(counts, new_counts)
            merges, steps = np.append(merges, new_merges), np.append(steps, new_steps)
        place = np.empty(len(keys), np.int64)
        place[np.append(old, new)] = np.arange(len(keys))
        return gather_lists(ids, counts, place)[0], counts[place], gather_lists(merges, steps, place)[0], steps[place]

    def _encode_words(self, points: np.ndarray, words: np.ndarray, sizes: np.ndarray,
                      keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words one after the other and how many each has, then the same of the merges made.

        With ``keys`` dropout skips merges. Words that go through the agenda list no merges.
        """
        word = np.repeat(np.arange(len(words)), sizes)
        first = np.cumsum(sizes) - sizes
        start = np.arange(sizes.sum()) - np.repeat(first, sizes)
        symbols = self._symbols(points[np.repeat(words, sizes) + start])
        final = np.full(len(symbols), -1, np.int32)
        long = np.flatnonzero(sizes > AGENDA_LENGTH)
        for k in long:
            for at, symbol in self._agenda(symbols[first[k]:first[k] + sizes[k]], None if keys is None else keys[k]):
                final[first[k] + at] = symbol
        live = sizes[word] <= AGENDA_LENGTH
        word, start, symbols = word[live], start[live], symbols[live]
        ranks, results = self._judge(np.arange(len(word)), word, start, symbols, sizes, keys)
        made, made_in = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        while len(word):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(np.where(ranks < NEVER, ranks << 32 | np.arange(len(word)), NEVER), heads)
            merged = best[best < NEVER] & ((1 << 32) - 1)
            if keys is None:
                made.append(self._places(merged, word, start, sizes).astype(np.int32))
                made_in.append(word[merged])
            symbols[merged] = results[merged]
            done = np.repeat(best == NEVER, np.diff(heads, append=len(word)))
            final[first[word[done]] + start[done]] = symbols[done]
            keep = ~done
            keep[merged + 1] = False
            merged = np.cumsum(keep)[merged] - 1
            word, start, symbols, ranks, results = (x[keep] for x in (word, start, symbols, ranks, results))
            # A merge changes only the pairs that the new piece is in.
            changed = np.append(merged, merged[(merged > 0) & (word[merged - 1] == word[merged])] - 1)
            ranks[changed], results[changed] = self._judge(changed, word, start, symbols, sizes, keys)
        at = np.flatnonzero(final >= 0)
        made_in = np.concatenate(made_in)
        return (*self._spell(final[at], np.searchsorted(first, at, side="right") - 1, len(words)),
                np.concatenate(made)[np.argsort(made_in, kind="stable")], np.bincount(made_in, minlength=len(words)))

    @staticmethod
    def _places(at: np.ndarray, word: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The places of the merges of the pieces ``at`` with their next ones, in words for the rounds."""
        after = np.minimum(at + 2, len(word) - 1)
        inside = (at + 2 < len(word)) & (word[after] == word[at])
        return _merge_place(start[at], start[at + 1], np.where(inside, start[after], sizes[word[at]]), 8)

    def _judge(self, at: np.ndarray, word: np.ndarray, start: np.ndarray, symbols: np.ndarray, sizes: np.ndarray,
               keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NEVER if there is none or dropout skips it) and result of merging the pieces ``at`` with their next ones."""
        ranks, results = np.full(len(at), NEVER), np.zeros(len(at), np.int32)
        final = len(word) - 1
        pairs = np.flatnonzero((at < final) & (word[np.minimum(at + 1, final)] == word[at]))
        ranks[pairs], results[pairs] = self.table.look_up(symbols[at[pairs]], symbols[at[pairs] + 1])
        if keys is not None:
            pairs = pairs[ranks[pairs] < NEVER]
            here = at[pairs]
            ranks[pairs[_skipped(keys[word[here]], self._places(here, word, start, sizes), self.rate)]] = NEVER
        return ranks, results

    def _agenda(self, symbols: np.ndarray, key: np.uint64 | None) -> Iterator[tuple[int, int]]:
        """Merges one long word with a heap of candidates; yields each piece's place and symbol."""
        size = len(symbols)
        piece, after, before = symbols.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
        ranks, results = self.table.look_up(symbols[:-1], symbols[1:])
        open_ = ranks < NEVER
        if key is not None:
            places = np.arange(size - 1)
            open_ &= ~_skipped(key, _merge_place(places, places + 1, places + 2), self.rate)
        heap = [(int(ranks[k]), int(k), int(k) + 1, int(k) + 2, int(results[k])) for k in np.flatnonzero(open_)]
        heapq.heapify(heap)
        alive = [True] * size

        def offer(start: int) -> None:
            middle = after[start]
            if middle < size:
                rank, result = self.table.look_up(np.array([piece[start]]), np.array([piece[middle]]))
                spot = _merge_place(*(np.array([v]) for v in (start, middle, after[middle])))
                if rank[0] < NEVER and not (key is not None and _skipped(key, spot, self.rate)[0]):
                    heapq.heappush(heap, (int(rank[0]), start, middle, after[middle], int(result[0])))

        while heap:
            _, start, middle, end, result = heapq.heappop(heap)
            if not (alive[start] and middle < size and alive[middle] and after[start] == middle and after[middle] == end):
                continue
            piece[start], after[start], alive[middle] = result, end, False
            if end < size:
                before[end] = start
            if before[start] >= 0:
                offer(before[start])
            offer(start)
        yield from ((k, piece[k]) for k in range(size) if alive[k])

    def _spell(self, symbols: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Put the byte pieces in place of characters that have no piece."""
        other = np.flatnonzero(symbols >= OTHER)
        letters = symbols[other] - OTHER
        counts = np.ones(len(symbols), np.int64)
        counts[other] = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        ids = np.repeat(symbols, counts)
        if len(other):
            spelt = np.frombuffer(letters.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
            ids[np.repeat(symbols >= OTHER, counts)] = self.table.byte_ids[spelt]
        return ids.astype(np.int32), np.bincount(word, counts, words).astype(np.int64)


def decode(column: pa.ListArray, table: MergeTable) -> pa.Array:
    """The texts that the ids stand for; null ids give null."""
    pieces = np.array(table.pieces, object)
    out = []
    offsets = column.offsets.to_numpy()
    spelt = pieces[column.flatten().to_numpy()] if len(column.flatten()) else pieces[:0]
    offsets = offsets - offsets[0]
    for k, valid in enumerate(column.is_valid().to_pylist()):
        out.append(b"".join(spelt[offsets[k]:offsets[k + 1]])[1:].decode() if valid else None)
    return pa.array(out, pa.string())


def encode_documents(docs: DataFrame, model_file: str | None = None, rate: float = 0.1, seed: int = 0,
                     text: str = "text", ids: str = "piece_ids", check: str = "restored") -> DataFrame:
    """Add the piece ids of every whole text, and whether decoding them restored it.

    ``model_file`` is a SentencePiece model, by default ``piece_bpe_32k.model``
    in the folder TOKENIZER_DIR; it is read on the driver and sent to the tasks.
    Null and empty texts have no ids. Columns with the new names are replaced.
    """
    table = MergeTable.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = docs.sparkSession.sparkContext.broadcast(MergeDropout(table, rate, seed))
    kept = docs.drop(ids, check)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                found = encoder.value.encode(part.column(text))
                back = decode(found, encoder.value.table).to_pylist()
                same = [a == (b or "") for a, b in zip(back, part.column(text).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, found, pa.array(same)], [*part.schema.names, ids, check])

    schema = StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType())), StructField(check, BooleanType())])
    return kept.mapInArrow(encode, schema)
