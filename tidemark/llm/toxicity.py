"""Toxicity scores that don't punish the mere mention of a group.

A logistic model over words and word beginnings is trained on labelled texts.
For every training text that names a group, a counterfactual copy names another
one, and the training penalises the difference between both scores; so identity
terms carry no weight of their own, however they are spread over the labels.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import drop_clashes, written

HASH_BITS = 22
_WORDS = re.compile(r"[^\W\d_]+")

#: Terms that name groups; each is swapped for the next one in its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european", "american", "arab"),
    ("immigrants", "natives", "refugees", "citizens"), ("old", "young"), ("disabled", "blind", "deaf"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
SWAPS = {a: b for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])}


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a lower-cased word and of its first four, five and six letters."""
    forms = {"=" + word} | {"^" + word[:n] for n in (4, 5, 6) if len(word) >= n}
    return tuple(zlib.crc32(f.encode()) >> 32 - HASH_BITS for f in forms)


def text_features(text: str, known: dict[str, tuple[int, ...]], swap: bool = False) -> set[int]:
    """Distinct features of a text; ``known`` remembers those of its words."""
    words = set(_WORDS.findall(text.lower()))
    if swap:
        words = {SWAPS.get(w, w) for w in words}
    out: set[int] = set()
    for w in words:
        found = known.get(w)
        if found is None:
            if len(known) > 300_000:
                known.clear()
            found = known[w] = word_features(w)
        out.update(found)
    return out


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str], float]:
        """A function from a text to its score; remembers the weights of words."""
        weight = dict(zip(self.features.tolist(), self.weights.tolist()))
        known: dict[str, tuple[int, ...]] = {}

        def score(text: str) -> float:
            found: set[int] = set()
            for w in set(_WORDS.findall(text.lower())):
                hit = known.get(w)
                if hit is None:
                    if len(known) > 300_000:
                        known.clear()
                    hit = known[w] = tuple(f for f in word_features(w) if f in weight)
                if hit:
                    found.update(hit)
            # Sorted, so that equal texts get equal sums on every machine.
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(weight[f] for f in sorted(found)), -30, 30))))

        return score


def _fit(rows: list[tuple[int, list[int], list[int] | None]], features: np.ndarray, fairness: float, l1: float, steps: int) -> ToxicityModel:
    """Proximal gradient descent on logistic loss, counterfactual gaps and an L1 norm."""
    def matrix(lists):
        lengths = [len(x) for x in lists]
        return np.repeat(np.arange(len(lists)), lengths), np.searchsorted(features, np.fromiter((f for x in lists for f in x), np.int64, sum(lengths)))

    labels = np.array([r[0] for r in rows], float)
    row, col = matrix([r[1] for r in rows])
    swapped = [i for i, r in enumerate(rows) if r[2] is not None]
    swap_row, swap_col = matrix([rows[i][2] for i in swapped])
    size, n = len(features), len(rows)
    sums = lambda r, c, w, k: np.bincount(r, w[c], k)
    weights, bias = np.zeros(size), float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    ahead, ahead_bias, momentum = weights.copy(), bias, 1.0
    # The largest singular value squared, by power iteration, bounds the curvature.
    v = np.ones(size)
    for _ in range(12):
        v = np.bincount(col, sums(row, col, v, n)[row], size).astype(float)
        top = np.linalg.norm(v)
        v /= top or 1
    rate = 1 / ((top / n) * (0.25 + 4 * fairness * bool(swapped)) + 0.25)
    for _ in range(steps):
        logit = sums(row, col, ahead, n) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / n
        gradient = np.bincount(col, error[row], size).astype(float)
        if swapped:
            gap = 2 * fairness * (logit[swapped] - ahead_bias - sums(swap_row, swap_col, ahead, len(swapped))) / n
            spread = np.zeros(n)
            spread[swapped] = gap
            gradient += np.bincount(col, spread[row], size) - np.bincount(swap_col, gap[swap_row], size)
        new = ahead - rate * gradient
        new = np.sign(new) * np.maximum(np.abs(new) - rate * l1, 0)
        new_bias = ahead_bias - rate * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        ahead_bias = new_bias + (momentum - 1) / following * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    used = np.abs(weights) > 1e-6
    return ToxicityModel(features[used], weights[used], bias)


def train(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, vocabulary: int = 4096, fairness: float = 1.0,
    l1: float = 1e-4, steps: int = 400, doc_id: str = "doc_id", text: str = "text",
) -> ToxicityModel:
    """Fit on ``labels`` (``doc_id, label`` 0/1) of texts in ``docs``.

    At most ``sample`` labels, chosen by a hash of their id, are used; this bounds
    what is broadcast and what the driver fits.  Spark counts each feature by
    label and keeps the ``vocabulary`` features that tell the labels apart best
    (chi-squared), plus every identity term.  Without labels all scores are 0.5.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label"))
        .filter("_id is not null and label in (0, 1)").groupBy("_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(sample)
    )
    shape = "label int, features array<int>, swapped array<int>"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            plain = [sorted(text_features(t, known)) for t in texts]
            other = [sorted(text_features(t, known, swap=True)) if not SWAPS.keys().isdisjoint(_WORDS.findall(t.lower())) else None for t in texts]
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plain, lists), pa.array(other, lists)], ["label", "features", "swapped"])

    # At most `sample` pairs of an id and a label: about a quarter of a megabyte.
    texts = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    matched = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("label", "_text")
    known = written(matched.mapInArrow(extract, shape), "labelled-features")
    n, positive = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < n:
        return ToxicityModel(np.array([], np.int64), np.array([]), 0.0)
    seen = known.select("label", F.explode("features").alias("f")).groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p"))
    share = positive / n
    distance = F.pow(F.col("p") - share * F.col("n"), 2) / (share * (1 - share) * F.col("n") * (1 - F.col("n") / (n + 1)))
    best = seen.filter("n >= 3").orderBy(F.desc(distance), "f").limit(vocabulary)
    terms = {f for w in SWAPS for f in word_features(w)}
    features = np.array(sorted({r["f"] for r in best.collect()} | terms))
    vocabulary_column = F.array(*map(F.lit, features.tolist()))
    short = known.select("label", F.array_intersect("features", vocabulary_column).alias("f"), F.array_intersect("swapped", vocabulary_column).alias("s"))
    rows = [(r["label"], r["f"], r["s"]) for r in short.collect()]
    return _fit(rows, features, fairness, l1, steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    The score depends on the text alone; a null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = shared.value.scorer()
        return pd.Series([scorer(t or "") for t in texts], dtype="float64")

    scored = drop_clashes(docs, ["score", "predicted"]).withColumn("score", score(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
