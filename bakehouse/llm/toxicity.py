"""Toxicity of documents whose insults may be disguised by leetspeak, spacing or repeated letters.

Disguised writing is treated as text that went through a noisy channel: every suspicious stretch
becomes a lattice of the characters it may stand for, and the most likely path under a character
trigram model of the corpus is what the writer meant (Viterbi decoding). A sparse logistic model
then scores the words and word beginnings of the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm.batches import held_out, joined, read, text_slices
from bakehouse.llm.labelled import labelled_sample
from bakehouse.session import materialize

# Labelled documents and features that the model is fitted on.
SAMPLE_SIZE = 10_000
FEATURES = 1_500
# Bytes of word beginnings that are features, beside whole words.
PREFIXES = (4, 5, 6, 7)
# Weight of the model's own vocabulary in the character model, beside that of the corpus.
VOCABULARY_SHARE = 0.2

# What a character may stand for in leetspeak.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SUSPICIOUS = re.compile(
    rb"[a-z][01345789@$!|+]|[01345789@$!|+][a-z]"  # a symbol beside a letter
    rb"|([a-z])\1"  # a letter twice
    rb"|[a-z][._*-][a-z]"  # a mark within a word
    # Single letters and symbols set apart.
    rb"|(?<![a-z0-9\x80-\xff])[a-z01345789@$!|+](?:[ ._*-]{1,2}[a-z01345789@$!|+]){2,}(?![a-z0-9\x80-\xff])"
)
# What a disguised stretch is read without.
SEPARATORS = bytes(c for c in range(256) if not 97 <= c <= 122 and chr(c) not in READINGS)
# Symbols that are also punctuation at a word's ends.
MARKS = b"!|+"
# Letters and symbols that may stand for each other look the same.
ALIKE = bytes.maketrans(b"0134578@$!|+9l", b"oieastbasiitgi")
REPEATED = re.compile(rb"(.)\1+", re.DOTALL)
LONG_RUN = re.compile(rb"(.)\1{2,}", re.DOTALL)
LETTER = re.compile(rb"[a-z]")
# ASCII letters in lower case and the bytes of other letters; all else separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Symbols of the character model: 0 for what separates words, 1 to 26 for a to z, 27 for other letters.
SYMBOL = np.array([c - 96 if 97 <= c <= 122 else 27 if c >= 128 else 0 for c in LETTERS], np.int64)
SYMBOLS = 28


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """How often each three symbols follow each other, as one array; texts are kept apart."""
    data, _ = joined(texts)
    symbols = SYMBOL[data]
    return np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], minlength=SYMBOLS**3)


def character_model(corpus: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Log probability of a symbol after two others, from the counts of the corpus and of a vocabulary."""

    def share(counts: np.ndarray) -> np.ndarray:
        table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.01
        return table / table.sum(axis=2, keepdims=True)

    return np.log((1 - VOCABULARY_SHARE) * share(corpus) + VOCABULARY_SHARE * share(vocabulary))


def decode(stretch: str, model: np.ndarray) -> str:
    """The most likely letters behind a disguised stretch.

    A space between single letters is dropped or parts two words, a run of one letter is read as one
    or two, and a symbol as any letter it resembles. Every letter read gets the mean information of a letter
    back, so that readings of different length compare fairly.
    """
    bonus = 2.3
    best: dict[int, dict[tuple[int, int], tuple[float, tuple]]] = {0: {(0, 0): (0.0, ())}}
    for at in range(len(stretch)):
        states = best.pop(at, None)
        if not states:
            continue
        char = stretch[at]
        end = at + 1
        while end < len(stretch) and stretch[end] == char:
            end += 1
        letters = READINGS.get(char, char if "a" <= char <= "z" else "")
        steps = [("", at + 1), *[(" ", at + 1)] * (char == " ")] if not letters else [(x, at + 1) for x in letters]
        if end - at >= 2 and letters:
            steps += [(x, end) for x in letters] + [(x + x, end) for x in letters]
        for (a, b), (score, path) in states.items():
            for text, to in steps:
                x, y, total = a, b, score
                for letter in text:
                    code = 0 if letter == " " else ord(letter) - 96
                    total += model[x, y, code] + bonus * (code > 0)
                    x, y = y, code
                there = best.setdefault(to, {})
                if (x, y) not in there or there[x, y][0] < total:
                    there[x, y] = (total, (path, text) if text else path)
    ends = best[len(stretch)]
    _, path = max((score + model[x, y, 0], path) for (x, y), (score, path) in ends.items())
    parts = []
    while path:
        path, text = path
        parts.append(text)
    return "".join(reversed(parts))


def outline(stretch: bytes) -> bytes:
    """What a stretch has in common with all its readings: letters that look alike made equal, runs made single."""
    return REPEATED.sub(rb"\1", stretch.translate(ALIKE))


def restorer(model: np.ndarray, features: Iterable[bytes] | None = None) -> Callable[[bytes], list[bytes]]:
    """A function that gives the restored words of a text's disguised stretches.

    With ``features``, words that can't have any of them in any reading are left out undecoded.
    """
    table = model.tolist()
    outlines = None if features is None else {outline(f.strip()) for f in features}
    lengths = sorted({len(x) for x in outlines or ()})

    class Table:
        def __getitem__(self, key: tuple[int, int, int]) -> float:
            a, b, c = key
            return table[a][b][c]

    @lru_cache(1 << 17)
    def known(stretch: bytes) -> tuple[bytes, ...]:
        words = [w for part in stretch.split(b" ") if (w := part.translate(None, SEPARATORS))]
        spaced, stretch = LONG_RUN.sub(rb"\1\1", b" ".join(words)), LONG_RUN.sub(rb"\1\1", b"".join(words))
        found = []
        if not LETTER.search(stretch):  # numbers and lines of tables
            return ()
        # Letters set apart by spaces may be one word or several.
        for reading in dict.fromkeys((stretch, stretch.strip(MARKS), spaced)):
            if outlines is not None:
                shape = outline(reading.replace(b" ", b""))
                begins = range(len(shape)) if b" " in reading else (0,)
                if not any(shape[i : i + n] in outlines for i in begins for n in lengths):
                    continue
            found += decode(reading.decode(), Table()).encode().split()
        return tuple(found)

    def restore(text: bytes) -> list[bytes]:
        text = text.lower()
        words, at = [], 0
        while hit := SUSPICIOUS.search(text, at):
            begin, at = hit.span()
            if b" " not in hit[0]:  # the whole word around the hit
                while begin and text[begin - 1] > 32:
                    begin -= 1
                while at < len(text) and text[at] > 32:
                    at += 1
            words += known(text[begin:at])
        return words

    return restore


def word_features(word: bytes) -> list[bytes]:
    """A word and its beginnings."""
    return [word + b" ", *(word[:n] for n in PREFIXES if len(word) >= n)]


def _feature_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either label each feature occurs."""
    for rows, texts in text_slices(batches, limit=8 << 20):
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(texts, rows.column("label").to_pylist(), strict=True):
            counts[label].update({f for word in set(text.translate(LETTERS).split()) for f in word_features(word)})
        for label, found in enumerate(counts):
            values = pa.array(list(found.values()), pa.int64())
            zeros = pa.array(np.zeros(len(found), np.int64))
            pair = [zeros, values] if label else [values, zeros]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), *pair], ["feature", "clean", "toxic"])


def _presence(features: dict[bytes, int]):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = [
                sorted({features[f] for word in set(text.translate(LETTERS).split()) for f in word_features(word) if f in features})
                for text in texts
            ]
            yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "found"])

    return mark


def fit_sparse_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 2e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with an L1 penalty, by accelerated proximal gradient steps.

    Both labels weigh the same in total.
    """
    positive = max(1, int(y.sum()))
    weight = np.where(y == 1, 0.5 / positive, 0.5 / max(1, len(y) - positive)).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    bias = 0.0
    ahead, ahead_bias, t = w, bias, 1.0
    # The largest step that is safe: the curvature is at most a quarter of the weighted squares.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        v /= max(1e-12, float(np.linalg.norm(v)))
    step = 4 / (float(np.linalg.norm(x.T @ (weight * (x @ v)))) + 1)
    for _ in range(steps):
        off = weight * (1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - y)
        moved = ahead - step * (x.T @ off)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_bias = ahead_bias - step * float(off.sum())
        t_new = (1 + math.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_bias = new + (t - 1) / t_new * (new - w), new_bias + (t - 1) / t_new * (new_bias - bias)
        w, bias, t = new, new_bias, t_new
    return w, bias


class ToxicityModel:
    """Feature weights, a bias, and the character model that restores disguised words."""

    def __init__(self, weights: dict[bytes, float], bias: float, characters: np.ndarray):
        self.weights, self.bias, self.characters = weights, bias, characters

    def scorer(self) -> Callable[[bytes], float]:
        """A function that gives a text's score between 0 and 1."""
        restore = restorer(self.characters, self.weights)
        weights, none = self.weights, ()
        known = lru_cache(1 << 17)(lambda word: tuple(f for f in word_features(word) if f in weights) or none)

        def score(text: bytes) -> float:
            words = set(text.translate(LETTERS).split())
            words.update(restore(text))
            total = self.bias + sum(weights[f] for f in {f for found in map(known, words) if found for f in found})
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 3, fold: int = 1) -> ToxicityModel:
    """Fit on about SAMPLE_SIZE labelled documents outside the held-out fold; the character model on all texts.

    Without labelled documents of both kinds, every text scores 0.
    """
    spark = docs.sparkSession
    sample = materialize(labelled_sample(docs, labels, label, folds, fold, SAMPLE_SIZE))
    sizes = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel({}, -math.inf, np.zeros((SYMBOLS, SYMBOLS, SYMBOLS)))
    counts = sample.mapInArrow(_feature_counts, "feature binary, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic >= 4")
    clean, toxic = F.col("clean") / sizes[0], F.col("toxic") / sizes[1]
    # How far the rates of a feature in toxic and clean texts differ, in standard errors.
    apart = (toxic - clean) / F.sqrt((toxic + 1 / sizes[1]) / sizes[1] + (clean + 1 / sizes[0]) / sizes[0])
    chosen = counts.orderBy(apart.desc(), "feature").limit(FEATURES).collect()
    features = {bytes(row["feature"]): i for i, row in enumerate(chosen)}
    rows = sample.mapInArrow(_presence(features), "label int, found array<int>").collect()
    x = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        x[i, row["found"]] = 1
    w, bias = fit_sparse_logistic(x, np.array([row["label"] for row in rows], np.float32))
    weights = {f: float(w[i]) for f, i in features.items() if w[i]}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for _, texts in text_slices(batches):
            total += trigram_counts(texts)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    corpus = np.zeros(SYMBOLS**3)
    for row in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        corpus[row["at"]] = row["n"]
    vocabulary = trigram_counts([f for f, weight in weights.items() if weight > 0])
    return ToxicityModel(weights, bias, character_model(corpus, vocabulary))


def toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """(doc_id, score) for every row of ``docs``; null and empty texts get the score of a text without words."""
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = model.scorer()
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(map(rate, texts), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with the columns of ``docs``."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = model.scorer()
        for rows, texts in text_slices(batches, text_column):
            yield rows.filter(pa.array([rate(text) < threshold for text in texts]))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents outside the held-out fold."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scored = toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
