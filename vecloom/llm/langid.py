"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. An n-gram's vector binds (multiplies)
its letters' vectors, each rotated by its place, and a text's profile bundles
(adds) the vectors of its n-grams. A language's prototype is the bundle of all its
training texts, and a text gets the language whose prototype is nearest by cosine.

Bundles are sums, so a text's product with a prototype is the sum of its n-grams'
products; these are computed once per worker, and texts cost a look-up per letter.
The length of a profile is taken from its n-gram counts, as random vectors are
nearly orthogonal: its square is the dimension times the sum of squared counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from vecloom.llm.workers import made_once, map_arrow

SLOTS = 64  # letters share slots by their code point; slot 0 stands for all that is no letter
GRAMS = SLOTS**3
_SLICE = 1 << 20


def _letters() -> np.ndarray:
    """The slot of every code point."""
    points = np.arange(0x110000)
    letter = np.array([chr(p).isalpha() for p in range(0x110000)])
    return np.where(letter, 1 + (points * 0x9E3779B1 >> 7) % (SLOTS - 1), 0).astype(np.uint8)


def vectors(dimensions: int, seed: int = 7) -> np.ndarray:
    """The random vector of each slot."""
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (SLOTS, dimensions))


def bundle(counts: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """The sum of the vectors of all trigrams by their ``counts``, one slot's vectors at a time."""
    total = np.zeros(letter.shape[1])
    first, second = np.roll(letter, 2, axis=1), np.roll(letter, 1, axis=1)
    by_first = counts.reshape(SLOTS, SLOTS, SLOTS)
    for a in np.flatnonzero(by_first.any(axis=(1, 2))):
        total += first[a] * (second * (by_first[a].astype(np.float64) @ letter)).sum(axis=0)
    return total


def products(prototypes: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Every trigram's product with each prototype of length one, [trigram, language]."""
    first, second = np.roll(letter, 2, axis=1), np.roll(letter, 1, axis=1)
    units = (prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-30)).astype(np.float32)
    out = np.empty((SLOTS, SLOTS, SLOTS, len(units)), np.float32)
    for language, unit in enumerate(units):
        for a in range(SLOTS):
            out[a, :, :, language] = (second * (first[a] * unit)) @ letter.T
    return out.reshape(GRAMS, len(units))


def trigrams(texts: list[str], slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts, with blanks at the ends of words, and the number of codes of each text."""
    joined = "\n".join(texts).lower()
    # Line ends that part texts are found by their place among all line ends.
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lines = np.flatnonzero(points == 10)
    cuts = np.append(lines[np.cumsum([t.count("\n") + 1 for t in texts])[:-1] - 1], len(points)) if len(texts) > 1 else np.array([len(points)])
    codes = slot[points]
    text = np.zeros(len(points) + 1, np.int32)
    np.add.at(text, cuts[:-1], 1)
    text = np.cumsum(text[:-1])
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    keep[:-1] |= codes[1:] > 0
    codes, text = codes[keep].astype(np.int32), text[keep]
    if len(codes) < 3:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    grams = (codes[:-2] * SLOTS + codes[1:-1]) * SLOTS + codes[2:]
    whole = text[2:] == text[:-2]
    return grams[whole], np.bincount(text[2:][whole], minlength=len(texts))


def _slices(column: pa.Array):
    """Rows' texts with blanks around them, in runs of about a million characters."""
    texts, size = [], 0
    for value in column:
        texts.append(f" {value.as_py() or ''} ")
        size += len(texts[-1])
        if size >= _SLICE:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def prototypes(labelled: DataFrame, dimensions: int = 2048) -> DataFrame:
    """(lang, profile): the bundle of all texts of each language. Null texts and languages teach nothing."""
    def run(batches):
        slot, letter = made_once(lambda: (_letters(), vectors(dimensions)), f"letters {dimensions}")
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                for texts in _slices(batch.column(0).filter(pa.array(langs == lang))):
                    counts[lang] = counts.get(lang, 0) + np.bincount(trigrams(texts, slot)[0], minlength=GRAMS)
        if counts:
            profiles = [bundle(c, letter).tolist() for c in counts.values()]
            yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(profiles, pa.list_(pa.float64()))], ["lang", "profile"])

    parts = map_arrow(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang"), run, "lang string, profile array<double>")
    return parts.groupBy("lang").agg(vector_to_array(Summarizer.sum(array_to_vector("profile"))).alias("profile"))


def predict(docs: DataFrame, profiles: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs`` with ``lang_pred`` and ``score`` (0 to 1, the cosine with the nearest prototype).

    ``profiles`` comes from ``prototypes`` and has a row for each language; it is
    held by every worker. Texts that are null or have no letter get ``und`` and 0,
    as do all texts if there is no prototype. Equal cosines go to the first language by name.
    """
    learned = sorted(profiles.collect())
    names = [r.lang for r in learned]
    matrix = np.array([r.profile for r in learned], np.float64)
    kept = docs.select(*columns, F.col("text").alias("_text"))

    def run(batches):
        def tables():
            return _letters(), products(matrix, vectors(matrix.shape[1])) if names else None

        slot, score = made_once(tables, f"products {hash(matrix.tobytes())}")
        for batch in batches:
            best, cosine = [], []
            for texts in _slices(batch.column(batch.num_columns - 1)):
                grams, sizes = trigrams(texts, slot)
                if not names or not len(grams):
                    best += [None] * len(texts)
                    cosine += [0.0] * len(texts)
                    continue
                owner = np.repeat(np.arange(len(texts)), sizes)
                sums = np.stack([np.bincount(owner, score[grams, i], len(texts)) for i in range(len(names))], axis=1)
                runs = np.sort(owner * GRAMS + grams)
                edges = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1], [True])))
                square = np.bincount(runs[edges[:-1]] // GRAMS, np.diff(edges).astype(float) ** 2, len(texts))
                near = sums / np.sqrt(np.maximum(square, 1) * matrix.shape[1])[:, None]
                top = near.argmax(axis=1)
                best += [names[i] if n else None for i, n in zip(top, sizes)]
                cosine += np.where(sizes > 0, np.clip(near[np.arange(len(top)), top], 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([b or "und" for b in best], pa.string()), pa.array(cosine, pa.float64())],
                                             [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return map_arrow(kept, run, f"{schema}, lang_pred string, score double")
