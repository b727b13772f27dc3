"""Quality of documents by attention over their passages, learned from labels of whole documents.

A document is a bag of passages of which only some show that it is poor. Each passage is encoded from
measures of its writing; gated attention, learned together with the rest, weighs the passages; and the
weighted mean is scored (attention-based multiple-instance learning, after Ilse and others).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm.batches import HASH_BASE, held_out, joined, mixed, read, runs, text_slices, word_hashes
from bakehouse.llm.labelled import labelled_sample

PASSAGE_WORDS = 50
# Labelled documents the model is fitted on, each with all its passages.
SAMPLE_SIZE = 10_000
HIDDEN = 16
ATTENTION = 8

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32, 0])
# Kinds of bytes whose share in a passage is measured.
BYTE_KINDS = [
    np.isin(np.arange(256), list(b"#*$%&<>!=~^")),
    np.isin(np.arange(256), list(b"|{}[]\\/")),
    np.isin(np.arange(256), list(b".,;:?'\"()-")),
    np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    np.isin(np.arange(256), list(b"0123456789")),
    np.arange(256) >= 128,
]
MEASURES = len(BYTE_KINDS) + 8


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each passage, and where each text's passages begin (one more entry than texts).

    A text without words has one passage, with all measures zero.
    """
    data, first = joined(texts)
    start, end = runs(~SPACE[data])
    text = np.searchsorted(first, start, side="right") - 1
    counts = np.bincount(text, minlength=len(texts))
    pieces = np.maximum(1, -(-counts // PASSAGE_WORDS))
    offsets = np.append(0, np.cumsum(pieces))
    measures = np.zeros((offsets[-1], MEASURES), np.float32)
    if not len(start):
        return measures, offsets
    place = np.arange(len(start)) - (np.cumsum(counts) - counts)[text]
    piece = offsets[text] + place // PASSAGE_WORDS
    size = end - start

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(piece, values, offsets[-1])

    words = np.maximum(total(np.ones(len(start))), 1)
    letters = np.maximum(total(size), 1)
    for i, kind in enumerate(BYTE_KINDS):
        sums = np.append(0, np.cumsum(kind[data]))
        measures[:, i] = total(sums[end] - sums[start]) / letters
    hashes = word_hashes(data, start, end)
    # Words that repeat the one before, and words whose three-word window occurred earlier in the text.
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    windows = hashes.copy()
    for i in (1, 2):
        windows[i:] = windows[i:] * HASH_BASE + hashes[:-i]
    windows = mixed(windows + text.astype(np.uint64) * HASH_BASE)
    order = np.argsort(windows, kind="stable")
    copied = np.zeros(len(start), bool)
    copied[order[1:]] = windows[order[1:]] == windows[order[:-1]]
    copied &= place >= 2
    breaks = np.append(0, np.cumsum(data == 10))
    lengths = letters / words
    own = [
        total(again) / words,
        total(copied) / words,
        lengths / 10,
        np.sqrt(np.maximum(total(size**2) / words - lengths**2, 0)) / 10,
        (total(breaks[np.append(start[1:], end[-1])] - breaks[start]) / words),
        np.log(words) / 4,
        np.repeat(np.log1p(counts), pieces) / 8,
        np.repeat(counts < 20, pieces),
    ]
    measures[:, len(BYTE_KINDS) :] = np.stack(own, 1)
    measures[np.repeat(counts == 0, pieces)] = 0
    return measures, offsets


class PassageModel:
    """Encoder, gated attention and scoring weights, with the means and scales of the measures."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        shapes = {"encode": (MEASURES + 1, HIDDEN), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "weigh": (ATTENTION,), "score": (HIDDEN + 1,)}
        self.weights = {name: draw.normal(0, 1 / np.sqrt(shape[0]), shape) for name, shape in shapes.items()}

    def forward(self, x: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Scores of bags of passages, and what the gradient needs."""
        w, starts, sizes = self.weights, offsets[:-1], np.diff(offsets)
        x = np.hstack([(x - self.mean) / self.scale, np.ones((len(x), 1))])
        h = np.tanh(x @ w["encode"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logit = (content * gate) @ w["weigh"]
        share = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        z = np.add.reduceat(share[:, None] * h, starts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(z @ w["score"][:-1] + w["score"][-1], -30, 30)))
        return score, {"x": x, "h": h, "content": content, "gate": gate, "share": share, "z": z}

    def gradient(self, x: np.ndarray, offsets: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss."""
        w, sizes = self.weights, np.diff(offsets)
        score, s = self.forward(x, offsets)
        off = (score - y) / len(y)
        d_z = np.repeat(off[:, None] * w["score"][:-1], sizes, axis=0)
        along = (d_z * s["h"]).sum(1)
        d_logit = s["share"] * (along - np.repeat(np.add.reduceat(s["share"] * along, offsets[:-1]), sizes))
        d_both = d_logit[:, None] * w["weigh"]
        d_content = d_both * s["gate"] * (1 - s["content"] ** 2)
        d_gate = d_both * s["content"] * s["gate"] * (1 - s["gate"])
        d_h = s["share"][:, None] * d_z + d_content @ w["content"].T + d_gate @ w["gate"].T
        return {
            "encode": s["x"].T @ (d_h * (1 - s["h"] ** 2)),
            "content": s["h"].T @ d_content,
            "gate": s["h"].T @ d_gate,
            "weigh": (s["content"] * s["gate"]).T @ d_logit,
            "score": np.append(s["z"].T @ off, off.sum()),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, updates: int = 1500, batch: int = 256, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over random batches, with a falling rate."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, updates + 1):
            chosen = draw.integers(0, len(bags), min(batch, len(bags)))
            offsets = np.append(0, np.cumsum([len(bags[i]) for i in chosen]))
            grads = self.gradient(np.concatenate([bags[i] for i in chosen]), offsets, labels[chosen])
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                step = rate * (1 - t / (updates + 1)) * np.sqrt(1 - 0.999**t) / (1 - 0.9**t)
                self.weights[k] = self.weights[k] - step * mean[k] / (np.sqrt(square[k]) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5, fold: int = 0) -> PassageModel:
    """Fit on about SAMPLE_SIZE labelled documents outside the held-out fold. Without any, scores mean nothing."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            measures, offsets = passages(texts)
            bags = [measures[a:b].ravel() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(bags, pa.list_(pa.float32()))], ["label", "bag"])

    sample = labelled_sample(docs, labels, label, folds, fold, SAMPLE_SIZE).mapInArrow(measure, "label int, bag array<float>").toArrow()
    bags = [np.array(bag, np.float32).reshape(-1, MEASURES) for bag in sample.column("bag").to_numpy()]
    if not bags:
        return PassageModel(np.zeros(MEASURES), np.ones(MEASURES))
    every = np.concatenate(bags)
    model = PassageModel(every.mean(0), every.std(0) + 0.01)
    model.fit(bags, sample.column("label").to_numpy().astype(float))
    return model


def passage_quality(docs: DataFrame, model: PassageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) of every row of ``docs``; a null text is an empty one."""
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(model.forward(*passages(texts))[0])], ["doc_id", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model of the labelled documents outside the held-out fold."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scored = passage_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
