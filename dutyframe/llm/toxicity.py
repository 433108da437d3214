"""Toxicity scores by logistic regression with FTRL-proximal updates.

A text's features are its distinct words, word pairs and pairs with one word
skipped, hashed to 32 bits.  Per-coordinate learning rates suit their very
different frequencies, and the L1 term leaves most weights at exactly zero, so
the model is a short table that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.llm.text_arrays import WORD_CHARS, blocks, column_bytes, mix64, word_hashes, word_owners

_FILTER_BITS = 20


@dataclass
class ToxicityModel:
    """Non-zero weights by feature hash (ascending), and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words, pairs and skip pairs with the text each is from, repeats included."""
    words, word_bounds = word_hashes(raw, bounds, WORD_CHARS)
    owner = word_owners(word_bounds)
    found, owners = [words], [owner]
    for skip in (1, 2):
        same = owner[skip:] == owner[:-skip]
        pair = mix64(words[:-skip] * np.uint64(2 * skip + 1) + words[skip:])
        found.append(pair[same])
        owners.append(owner[skip:][same])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(owners)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, size: int, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 3.0, l2: float = 0.1, epochs: int = 2) -> tuple[np.ndarray, float]:
    """Weights and intercept after passes over rows of distinct feature indices.

    The intercept is the smoothed log-odds of the labels and is not updated, so a
    row without known features gets the base rate.
    """
    rate = (labels.sum() + 0.5) / (len(labels) + 2)
    intercept = float(np.log(rate / (1 - rate)))
    z, n = np.zeros(size), np.zeros(size)
    for _ in range(epochs):
        for at, label in zip(rows, labels, strict=True):
            zi, root = z[at], np.sqrt(n[at])
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2), 0.0)
            g = 1 / (1 + np.exp(-np.clip(intercept + w.sum(), -35, 35))) - label
            n[at] += g * g
            z[at] = zi + g - (np.sqrt(n[at]) - root) / alpha * w
    root = np.sqrt(n)
    return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + root) / alpha + l2), 0.0), intercept


def frequent_features(rows: list[np.ndarray], least: int, slices: int = 32) -> np.ndarray:
    """Features that at least ``least`` rows have, ascending; counted one range of hashes at a time to save memory."""
    edges = (np.arange(1, slices, dtype=np.uint64) << np.uint64(32)) // np.uint64(slices)
    cuts = [np.concatenate([[0], np.searchsorted(row, edges.astype(np.uint32)), [len(row)]]) for row in rows]
    found = []
    for i in range(slices):
        features, counts = np.unique(np.concatenate([row[c[i] : c[i + 1]] for row, c in zip(rows, cuts, strict=True)]), return_counts=True)
        found.append(features[counts >= least])
    return np.concatenate(found)


def _train(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for block in blocks(batches, "text"):
        found, owner = text_features(*column_bytes(block.column("text")))
        keys = np.unique(owner.astype(np.uint64) << np.uint64(32) | found)
        edges = np.searchsorted(keys >> np.uint64(32), np.arange(block.num_rows + 1))
        rows += [keys[a:b].astype(np.uint32) for a, b in zip(edges, edges[1:], strict=False)]
        labels.append(block.column("label").to_numpy(zero_copy_only=False))
    if not rows:
        return
    known = frequent_features(rows, least)
    for i, row in enumerate(rows):
        at = np.searchsorted(known, row)
        at[at == len(known)] = 0
        rows[i] = (at[known[at] == row] if len(known) else at[:0]).astype(np.int32)
    weights, intercept = fit_ftrl(rows, np.concatenate(labels), len(known))
    used = weights != 0
    yield pa.RecordBatch.from_pydict({
        "feature": np.concatenate([[-1], known[used].astype(np.int64)]),
        "weight": np.concatenate([[intercept], weights[used]]),
    })


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 16_384, least: int = 5,
                 id_column: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on labelled documents.

    Training is sequential, so it runs in one task over at most ``max_rows``
    labelled documents, chosen by a hash of their id; features in fewer than
    ``least`` of them are left out.  Labels other than 0 and 1, and ids without a
    document, are ignored; of repeated ids one label counts.  Without any
    label the model gives every text the same low score.
    """
    order = F.xxhash64(F.lit("toxicity"), "id")
    chosen = (
        labels.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label"))
        .groupBy("id").agg(F.max("label").alias("label")).orderBy(order, "id").limit(max_rows)
    )
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
        .repartition(1).sortWithinPartitions(order, "id", "text").select("text", "label")
    )
    model = rows.mapInArrow(lambda batches: _train(batches, least), "feature long, weight double").toPandas()
    model = model.sort_values("feature")
    weights = model["weight"].to_numpy()
    return ToxicityModel(model["feature"].to_numpy()[1:].astype(np.uint32), weights[1:], float(weights[0]) if len(model) else -3.0)


def score_texts(column: pa.Array, model: ToxicityModel, maybe: np.ndarray) -> np.ndarray:
    """Probability of each text; ``maybe`` marks the low bits that some known feature has."""
    found, owner = text_features(*column_bytes(column))
    hit = np.flatnonzero(maybe[found & np.uint32((1 << _FILTER_BITS) - 1)])
    found, owner = found[hit], owner[hit]
    at = np.minimum(np.searchsorted(model.features, found), max(len(model.features) - 1, 0))
    known = model.features[at] == found if len(model.features) else np.zeros(len(found), bool)
    pairs = np.unique(owner[known].astype(np.int64) * len(model.features) + at[known]) if known.any() else np.zeros(0, np.int64)
    total = np.bincount(pairs // max(len(model.features), 1), model.weights[pairs % max(len(model.features), 1)], len(column)) if len(pairs) else np.zeros(len(column))
    return 1 / (1 + np.exp(-np.clip(model.intercept + total, -35, 35)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity",
                   returned: list[str] | None = None) -> DataFrame:
    """Add ``column``, the probability that a text is toxic, from its whole text.

    ``returned`` names the input columns to pass on (default: all); an input column
    called like ``column`` is replaced.  Null and empty texts get the base rate.
    """
    keep = [c for c in (docs.columns if returned is None else returned) if c != column]
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[model.features & np.uint32((1 << _FILTER_BITS) - 1)] = True
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("__text"))
    schema = source.select(*[F.col(f"`{c}`") for c in keep], F.lit(0.0).alias(column)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "__text"):
            scores = pa.array(score_texts(block.column("__text"), model, maybe))
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], scores], names=[*keep, column])

    return source.mapInArrow(score, schema)
