"""Toxicity scores from a factorization machine over hashed terms.

A text's features are its distinct words and their first four and five bytes,
hashed into a fixed number of slots. Besides one weight per slot, the machine
learns a short vector per slot, and the products of these vectors weigh pairs of
terms that are harmless apart but toxic together.

The model is fitted on a bounded, hash-ordered sample of labelled texts and has
a fixed size, so it can be sent to every task. Scoring is one pass without a
shuffle. Null and empty texts score the model's bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.word_hashes import hashed_slices

SLOTS = 1 << 18
FACTORS = 4
PREFIXES = (4, 5)
#: Labelled texts of each class that the fit may take: its memory and time bound.
MAX_PER_CLASS = 4096
#: A slot takes part if its log-likelihood ratio between the classes is at least this.
MIN_ASSOCIATION = 14.0
#: Texts that score at least this count as toxic.
TOXIC = 0.7


def term_slots(texts: pa.Array, telling: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct feature slots of each text, in order; only those in ``telling``, if given."""
    for _, hashes, bounds in hashed_slices(texts, PREFIXES):
        slots = np.stack([(h & np.uint64(SLOTS - 1)).astype(np.int32) for h in hashes], axis=1)
        if telling is not None:
            kept = telling[slots].any(axis=1)
            slots, bounds = slots[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
        for start, stop in zip(bounds[:-1], bounds[1:]):
            found = np.unique(slots[start:stop])
            yield found if telling is None else found[telling[found]]


@dataclass
class FactorizationMachine:
    """``bias + sum(w) + sum over pairs <v_i, v_j>``, read as log odds."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @property
    def telling(self) -> np.ndarray:
        """Which slots carry any weight."""
        return (self.weights != 0) | (self.vectors != 0).any(axis=1)

    def log_odds(self, rows: list[np.ndarray]) -> np.ndarray:
        """The log odds of each row of distinct slots."""
        sizes = np.array([len(r) for r in rows])
        out = np.full(len(rows), self.bias)
        if not sizes.sum():
            return out
        slots = np.concatenate(rows)
        heads = (np.cumsum(sizes) - sizes)[sizes > 0]
        vectors = self.vectors[slots]
        sums = np.add.reduceat(vectors, heads)
        squares = np.add.reduceat((vectors**2).sum(1), heads)
        out[sizes > 0] += np.add.reduceat(self.weights[slots], heads) + 0.5 * ((sums**2).sum(1) - squares)
        return out

    def probability(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -30, 30)))


def telling_slots(rows: list[np.ndarray], labels: np.ndarray, least: float = MIN_ASSOCIATION) -> np.ndarray:
    """Slots whose presence depends on the label, by the log-likelihood ratio of their 2x2 table."""
    counts = [np.bincount(np.concatenate([np.zeros(0, int), *(r for r, y in zip(rows, labels) if y == side)]), minlength=SLOTS) for side in (0, 1)]
    sizes = [max(1, int((labels == side).sum())) for side in (0, 1)]
    both = sum(counts) / sum(sizes)
    ratio = np.zeros(SLOTS)
    for count, size in zip(counts, sizes):
        for seen, expected in ((count, both * size), (size - count, (1 - both) * size)):
            some = (seen > 0) & (expected > 0)
            ratio[some] += 2 * seen[some] * np.log(seen[some] / expected[some])
    return ratio >= least


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> FactorizationMachine:
    """Fits the machine on the labelled texts of ``docs``, joined on ``doc_id``.

    Takes at most ``MAX_PER_CLASS`` labelled documents of each class, the first
    in the order of a hash of their id. Rows without an id or a label of 0 or 1
    are left out. Without any labelled text, every score is one half.
    """
    picked = None
    for side in (0, 1):
        of_class = (
            labels.where(F.col(label) == side).where(F.col("doc_id").isNotNull())
            .select("doc_id", F.lit(side).alias("side")).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_PER_CLASS)
        )
        picked = of_class if picked is None else picked.unionByName(of_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array(list(term_slots(texts)), pa.list_(pa.int32()))

    table = rows.select("doc_id", "side", slots("text").alias("slots")).toArrow()
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    found = [np.asarray(x, np.int32) for chunk in table["slots"].chunks for x in chunk.to_numpy(zero_copy_only=False)]
    return fit([found[i] for i in order], table["side"].to_numpy()[order])


def toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> Column:
    """The probability, 0 to 1, that each text of ``docs`` is toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        machine = sent.value
        return pa.array(machine.probability(list(term_slots(texts, machine.telling))))

    return score(docs[text])


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.1, decay: float = 1e-4, seed: int = 11) -> FactorizationMachine:
    """Fits by mini-batches with a step size per slot.

    Slots that do not tell the classes apart keep zero weights, so long texts
    gather no noise. Each class weighs the same in total.
    """
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(0.0, np.zeros(SLOTS), np.zeros((SLOTS, FACTORS)))
    if not len(rows) or labels.min() == labels.max():
        model.bias = 0.0 if not len(rows) else float(np.where(labels[0], 3.0, -3.0))
        return model
    telling = telling_slots(rows, labels)
    model.vectors[telling] = rng.normal(0, 0.05, (int(telling.sum()), FACTORS))
    rows = [r[telling[r]] for r in rows]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    seen_w, seen_v, seen_b = np.full(SLOTS, 1e-2), np.full((SLOTS, FACTORS), 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            picked = order[at : at + batch]
            part = [rows[i] for i in picked]
            error = weight[picked] * (model.probability(part) - labels[picked]) / len(picked)
            sizes = np.array([len(r) for r in part])
            seen_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
            if not sizes.sum():
                continue
            slots, each = np.concatenate(part), np.repeat(error, sizes)
            vectors = model.vectors[slots]
            heads = (np.cumsum(sizes) - sizes)[sizes > 0]
            sums = np.repeat(np.add.reduceat(vectors, heads), sizes[sizes > 0], axis=0)
            used, where = np.unique(slots, return_inverse=True)
            step = np.bincount(where, each) + decay * model.weights[used]
            seen_w[used] += step**2
            model.weights[used] -= rate * step / np.sqrt(seen_w[used])
            for k in range(FACTORS):
                step = np.bincount(where, each * (sums[:, k] - vectors[:, k])) + decay * model.vectors[used, k]
                seen_v[used, k] += step**2
                model.vectors[used, k] -= rate * step / np.sqrt(seen_v[used, k])
    return model
