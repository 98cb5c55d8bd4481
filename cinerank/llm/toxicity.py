"""Score texts for toxicity with a sparse logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs and pairs with one word between them.
Each weight has its own learning rate, which falls as its feature is seen, and
an L1 penalty keeps weights at zero unless they matter, so the trained model
is a short list that travels to every task.

All labelled documents are learned from. They are dealt to tasks of a bounded
number of documents, each of which trains a model of its own, and the mean of
their weights is the model.

Features are only built from the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import map_column, plain_words
from cinerank.operators.joins import small_side
from cinerank.sources.store import materialize

HASH_BITS = 20
#: About how many labelled documents one task trains on.
DOCUMENTS_PER_TASK = 12_000


@dataclass(frozen=True)
class Ftrl:
    """Settings of the optimiser: learning rate, its damping, and the L1 and L2 penalties.

    ``toxic_weight`` is what a toxic document counts for beside a clean one, as toxic ones are rare.
    The defaults had the least log loss in five-fold cross-validation over training documents.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 25.0
    l2: float = 1.0
    epochs: int = 10
    toxic_weight: float = 2.0


@dataclass(frozen=True)
class Model:
    """Weights that aren't zero, by ascending feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def hashed_features(text: str | None) -> np.ndarray:
    """The distinct features of a text as numbers below ``2**HASH_BITS``."""
    words = plain_words(text)
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = one[:-1] * np.uint64(0x9E3779B1) + one[1:] * np.uint64(3)
    skips = one[:-2] * np.uint64(0x85EBCA77) + one[2:] * np.uint64(5)
    mixed = np.concatenate([one, pairs, skips]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit(examples: list[tuple[int, np.ndarray]], settings: Ftrl) -> Model:
    """Train on (label, features) pairs. Without both labels, the model has only an intercept."""
    positive = sum(label for label, _ in examples)
    share = (positive + 0.5) / (len(examples) + 1) if examples else 0.0
    intercept = float(np.log(share / (1 - share))) if examples else -1.0
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * settings.l1 - z[at]
        rate = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(np.abs(z[at]) > settings.l1, pull / rate, 0.0)

    if 0 < positive < len(examples):
        random = np.random.default_rng(1)
        for _ in range(settings.epochs):
            for i in random.permutation(len(examples)):
                label, at = examples[i]
                now = weights(at)
                error = (_sigmoid(intercept + now.sum()) - label) * (settings.toxic_weight if label else 1.0)
                step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / settings.alpha
                z[at] += error - step * now
                n[at] += error * error
                intercept -= 0.01 * error
    final = weights(slice(None))
    kept = np.flatnonzero(final)
    return Model(kept.astype(np.int32), final[kept], float(intercept))


def train(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_task: int = DOCUMENTS_PER_TASK,
    settings: Ftrl = Ftrl(),
) -> Model:
    """Fit the model on all labelled documents, about ``per_task`` of them in each task.

    A hash of their id deals out the documents, so every run gives the same
    model. Tasks return their weights that aren't zero; the model's is the mean
    over all documents.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = max(1, -(-known.count() // per_task))
    labelled = texts.join(small_side(known), "id").withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)))

    def fit_part(rows: pa.Table) -> pa.Table:
        examples = sorted(zip(*[rows[c].to_pylist() for c in ("id", "label", "text")]), key=lambda r: (r[0], r[2] or ""))
        model = fit([(label, hashed_features(text)) for _, label, text in examples], settings)
        # The intercept stands behind all features.
        features, weights = np.append(model.features, 1 << HASH_BITS), np.append(model.weights, model.intercept)
        return pa.table({"feature": features.astype("int32"), "weight": weights, "n": np.full(len(features), len(examples))})

    fitted = materialize(labelled.groupBy("part").applyInArrow(fit_part, "feature int, weight double, n long"), "weights")
    intercept = F.col("feature") == 1 << HASH_BITS
    n = fitted.where(intercept).agg(F.sum("n")).first()[0]
    if n is None:
        return fit([], settings)
    mean = fitted.groupBy("feature").agg(F.sum(F.col("weight") * (F.col("n") / n)).alias("weight")).orderBy("feature").toArrow()
    features, weights = mean["feature"].to_numpy(), mean["weight"].to_numpy()
    return Model(features[:-1], weights[:-1], float(weights[-1]))


def score(df: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, score`` for every row of ``df``: the probability that the text is toxic. Null texts are empty."""

    def make() -> Callable[[str | None], tuple]:
        dense = np.zeros(1 << HASH_BITS)
        dense[model.features] = model.weights
        return lambda text: (_sigmoid(model.intercept + dense[hashed_features(text)].sum()),)

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_column(rows, "text", ["id"], "score double", make).withColumnRenamed("id", id_col)


def without_toxic(df: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose text scores below ``threshold``, with all their columns."""
    rows = df.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return score(rows, model, "row").where(F.col("score") < threshold).select("row.*")


def held_out(id_col: Column) -> Column:
    """Whether a document is kept for testing: its id's CRC-32 is divisible by 5."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0
