"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector: the letters' vectors, shifted by their place in the run, are
multiplied element by element. A text's vector is the sum (bundle) of its runs'
vectors, and so is a language's prototype over all its training texts. A text
belongs to the language whose prototype has the largest cosine with it.

Sums commute with dot products. So the product of a text with a prototype is the
sum, over the text's runs, of each run's product with that prototype, which is
looked up in a table made once. The result is the same as with explicit vectors
of the text, at a few table lookups a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quintal.llm.text_arrays import code_points, mix, slices
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

SYMBOLS = 64
DIMENSIONS = 2048
UNKNOWN = "und"


def _symbol_table() -> np.ndarray:
    """A symbol for each code point of the first plane: 0 for what isn't a letter,
    1 to 26 for a to z, and a hashed one of the others for every other letter."""
    table = np.zeros(1 << 16, np.uint8)
    letters = [p for p in range(1 << 16) if chr(p).isalpha()]
    small = np.array([ord(chr(p).lower()[0]) for p in letters], np.uint64)
    other = 27 + (mix(small) % np.uint64(SYMBOLS - 27)).astype(np.int64)
    table[letters] = np.where((small >= 97) & (small <= 122), small.astype(np.int64) - 96, other)
    return table


_TABLES: dict[str, np.ndarray] = {}


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of every run of three symbols with a letter in its middle, where
    each text's runs start, and whether a text has any letter. A gap between words is one symbol."""
    if "symbols" not in _TABLES:
        _TABLES["symbols"] = _symbol_table()
    points, offsets = code_points(column)
    symbols = np.zeros(len(points) + 2, np.int32)
    high = points >= 1 << 16
    symbols[1:-1] = _TABLES["symbols"][np.where(high, 0, points)]
    if high.any():
        letters = [k for k in np.flatnonzero(high) if chr(points[k]).isalpha()]
        symbols[np.array(letters, int) + 1] = SYMBOLS - 1
    before, after = symbols[:-2].copy(), symbols[2:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(points))]
    before[inner] = 0
    after[inner - 1] = 0
    middle = symbols[1:-1]
    at = np.flatnonzero(middle)
    codes = (before[at] * SYMBOLS + middle[at]) * SYMBOLS + after[at]
    return codes, np.searchsorted(at, offsets), np.diff(np.searchsorted(at, offsets)) > 0


def _vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vectors of runs of three symbols."""
    letters = np.random.default_rng(20240229).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    first, middle, last = codes // SYMBOLS**2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[middle] * letters[last]


@dataclass
class LanguageProfiles:
    """Prototypes of the learned languages, as each run's product with them."""

    languages: list[str]
    products: np.ndarray  # SYMBOLS**3 x languages, float32

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine of each text."""
        codes, first, lettered = _runs(column)
        n = len(first) - 1
        names, scores = np.full(n, UNKNOWN, object), np.zeros(n)
        if not lettered.any() or not self.languages:
            return names, scores
        starts = first[:-1][lettered]
        dots = np.stack([np.add.reduceat(self.products[codes, k], starts, dtype=np.float64)
                         for k in range(len(self.languages))], axis=1)
        lengths = np.array([np.sqrt((_counts(codes[a:b]).astype(np.float64) ** 2).sum())
                            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True) if b > a])
        cosines = dots / (lengths * np.sqrt(DIMENSIONS))[:, None]
        names[lettered] = np.array(self.languages, object)[cosines.argmax(axis=1)]
        scores[lettered] = np.clip(cosines.max(axis=1), 0, 1)
        return names, scores


def _counts(codes: np.ndarray) -> np.ndarray:
    """How often each distinct code occurs."""
    codes = np.sort(codes)
    ends = np.flatnonzero(np.concatenate((codes[1:] != codes[:-1], [True])))
    return np.diff(ends, prepend=-1)


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageProfiles:
    """Bundle the runs of all labelled texts into one prototype per language.

    Rows without a language are left out. Tasks add up their own counts first;
    what reaches the driver is one number per language and distinct run, at most
    ``SYMBOLS**3`` a language however many texts there are. Each text has the
    same weight, so long ones don't drown the rest.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                codes, first, lettered = _runs(part.column("text"))
                weights = 1 / np.repeat(np.maximum(1, np.diff(first)), np.diff(first))
                names = np.array(part.column("lang").to_pylist(), object)
                of = np.repeat(names, np.diff(first))
                for name in set(names[lettered]):
                    own = of == name
                    sums.setdefault(name, np.zeros(SYMBOLS**3))
                    sums[name] += np.bincount(codes[own], weights[own], SYMBOLS**3)
        for name, found in sums.items():
            codes = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(codes), pa.string()), pa.array(codes, pa.int32()), pa.array(found[codes])],
                ["lang", "code", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL")
    sums = (rows.mapInArrow(count, "lang string, code int, n double")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    if not languages:
        return LanguageProfiles([], np.zeros((SYMBOLS**3, 0), np.float32))
    prototypes = np.stack([_bundle(own["code"].to_numpy(), own["n"].to_numpy())
                           for own in (sums[sums["lang"] == name].sort_values("code") for name in languages)])
    prototypes -= prototypes.mean(axis=0) * (len(languages) > 1)  # what all languages share tells nothing
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    products = np.concatenate([_vectors(codes).astype(np.float32) @ prototypes.T.astype(np.float32)
                               for codes in np.array_split(np.arange(SYMBOLS**3), 64)])
    return LanguageProfiles(languages, products)


def _bundle(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(DIMENSIONS)
    for k in range(0, len(codes), 4096):
        total += weights[k:k + 4096] @ _vectors(codes[k:k + 4096])
    return total


def identify(docs: DataFrame, profiles: LanguageProfiles, text: str = "text",
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language and its cosine (0 to 1) to every row.

    Texts that are null or have no letter get ``und`` and 0. All columns pass
    through; a column that already has one of the new names is replaced.
    """
    kept = docs.drop(*names)
    model = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found, scores = model.value.predict(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.string()), pa.array(scores)], [*part.schema.names, *names])

    schema = StructType([*kept.schema.fields, StructField(names[0], StringType()), StructField(names[1], DoubleType())])
    return kept.mapInArrow(predict, schema)
