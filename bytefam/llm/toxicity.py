"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labels; all other text is unlabelled, so toxic texts nobody
marked do no harm. The risk of a classifier ``f`` with class prior ``p`` is::

    p * E_toxic[loss(f)] + max(0, E_unlabelled[loss(-f)] - p * E_toxic[loss(-f)])

A text is the set of its words and of their first ``STEM`` bytes, with A-Z in lower case. Several
classifiers are fitted side by side, each on its own unlabelled texts, and their average scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.llm.blocks import LOWER, blocks, long_column, word_hashes, words

STEM = 6

#: Everything but ASCII letters and digits and the bytes of other letters parts words.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Sample:
    """How many texts a fit may use; more labels or text than this don't make it slower.

    ``toxic`` confirmed toxic texts go to every classifier, ``unlabelled`` others to each.
    """

    toxic: int = 4000
    unlabelled: int = 6000
    classifiers: int = 4


@dataclass
class ToxicityModel:
    """Hashes of the words that speak for toxicity, in order, with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, feature = text_features(data, offsets, self.features)
        total = np.bincount(row, self.weights[np.searchsorted(self.features, feature)], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -700, 700)))


def text_features(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of several texts, by row; only ``known`` (sorted) features."""
    plain = LOWER[data]
    starts, ends = words(plain, offsets, BREAKS)
    feature = np.concatenate([word_hashes(plain, starts, ends), ~word_hashes(plain, starts, ends, STEM)]).view(np.int64)
    row = np.tile(np.searchsorted(offsets, starts, "right") - 1, 2)
    if known is not None:
        at = np.searchsorted(known, feature)
        hit = np.append(known, 0)[at] == feature
        hit &= at < len(known)
        row, feature = row[hit], feature[hit]
    order = np.lexsort((feature, row))
    row, feature = row[order], feature[order]
    new = np.append(True, (row[1:] != row[:-1]) | (feature[1:] != feature[:-1]))[: len(row)]
    return row[new], feature[new]


def fit_classifier(texts: list[np.ndarray], toxic: np.ndarray, prior: float, least: float = 5, steps: int = 300, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a linear classifier by the non-negative risk; returns its features, weights and bias.

    ``texts`` holds each text's distinct features and ``toxic`` marks the confirmed toxic ones. A
    feature is used if it is more frequent in those by over ``least`` standard errors.
    """
    names, column = np.unique(np.concatenate(texts), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    n, m = toxic.sum(), (~toxic).sum()
    hit, other = (np.bincount(column[side[row]], minlength=len(names)) for side in (toxic, ~toxic))
    share = (hit + other + 1) / (n + m + 2)
    gain = (hit / n - other / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
    chosen = np.flatnonzero((gain > least) & (hit > 1))
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    inside = place[column] >= 0
    x = np.zeros((len(texts), len(chosen)), np.float32)
    x[row[inside], place[column[inside]]] = 1
    positive, unlabelled = x[toxic], x[~toxic]

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    theta = np.append(np.zeros(len(chosen)), np.log(prior / (1 - prior)))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        fp, fu = positive @ theta[:-1] + theta[-1], unlabelled @ theta[:-1] + theta[-1]
        slope_p, slope_u = -prior * sigmoid(-fp) / n, sigmoid(fu) / m
        if np.logaddexp(0, fu).mean() >= prior * np.logaddexp(0, fp).mean():
            slope_p -= prior * sigmoid(fp) / n
        else:  # the unlabelled texts are overfitted: undo some of that part alone
            slope_p, slope_u = prior * sigmoid(fp) / n, -slope_u
        gradient = np.append(slope_p @ positive + slope_u @ unlabelled + 1e-4 * theta[:-1], slope_p.sum() + slope_u.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return names[chosen], theta[:-1], float(theta[-1])


def train(docs: DataFrame, labels: DataFrame, sample: Sample | None = None) -> ToxicityModel | None:
    """Fit classifiers from the documents whose ``labels`` row has toxic = 1.

    Returns None if there are none, or if no word tells them from other texts.
    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (1, 0 or null for unknown); both
    hold only what may be learned from. The class prior is the toxic share of the known labels.
    The sample is drawn by hash of doc_id, so it is the same in every run.
    """
    sample = sample or Sample()
    prior = labels.where("toxic IS NOT NULL").agg(F.avg("toxic")).first()[0]
    if not prior:
        return None
    order = F.xxhash64("doc_id")
    toxic = labels.where("toxic = 1 AND doc_id IS NOT NULL").select("doc_id").distinct().orderBy(order, "doc_id").limit(sample.toxic)
    others = docs.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(order, "doc_id").limit(sample.unlabelled * sample.classifiers)
    parts = F.array(*map(F.lit, range(sample.classifiers)))
    dealt = toxic.select("doc_id", F.lit(True).alias("toxic"), F.explode(parts).alias("part")).union(
        others.select("doc_id", F.lit(False), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(sample.classifiers)).cast("int"))
    )
    # At most Sample's number of short rows, so the broadcast is bounded.
    texts = docs.select("doc_id", "text").join(F.broadcast(dealt), "doc_id").select("part", "toxic", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            row, feature = text_features(data, offsets)
            cuts = np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(cuts), pa.array(feature))
            yield pa.record_batch([rows.column(0), rows.column(1), found], names=["part", "toxic", "features"])

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        marks = texts["toxic"].to_numpy(bool)
        if marks.all() or not marks.any():
            return pd.DataFrame({"feature": [], "weight": [], "is_bias": []})
        names, weights, bias = fit_classifier(list(texts["features"]), marks, min(max(prior, 1e-6), 1 - 1e-6))
        if not len(names):  # without a telling word every text would score the class prior
            return pd.DataFrame({"feature": [], "weight": [], "is_bias": []})
        return pd.DataFrame({"feature": np.append(names, 0), "weight": np.append(weights, bias), "is_bias": np.append(np.zeros(len(names), bool), True)})

    sparse = texts.mapInArrow(features, "part int, toxic boolean, features array<long>")
    fitted = sparse.groupBy("part").applyInPandas(fit, "feature long, weight double, is_bias boolean").toPandas()
    biases = fitted.loc[fitted["is_bias"], "weight"]
    if biases.empty:
        return None
    weights = fitted[~fitted["is_bias"]].groupby("feature")["weight"].sum() / len(biases)
    return ToxicityModel(weights.index.to_numpy(np.int64), weights.to_numpy(), float(biases.mean()))


def score_documents(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: doc_id, score from 0 to 1, predicted (1 from ``threshold`` on).

    A null text is scored as an empty one. Without a model every score is 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            scores = model.score(data, offsets) if model else np.zeros(rows.num_rows)
            yield pa.record_batch([long_column(rows, "doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def keep_civil(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            yield rows.filter(pa.array(model.score(data, offsets) < threshold))

    return docs.mapInArrow(keep, docs.schema) if model else docs
