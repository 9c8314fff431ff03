"""Scores texts for quality with a classifier that learns from trusted good texts and unlabelled ones.

Bad texts are never shown to it as such.  The risk over good texts, weighted by
their estimated share, and over unlabelled ones gives an unbiased estimate of
the risk over bad texts; it is held at zero or above, so that the classifier
cannot overfit to the good texts it knows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.columns import text_column, with_results
from postflow.sources.tables import table_path

#: Texts that training reads at most, about, of each kind: known to be good, and unlabelled.
TRAINING_TEXTS = 20_000
THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
RESULTS = "score double, predicted int"

#: Groups of bytes whose shares describe a text: each ASCII sign on its own, the rest by kind.
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
_GROUP = np.zeros(256, dtype=np.int64)
for _n, _codes in enumerate([range(65, 91), range(97, 123), range(48, 58), range(128, 256), [10], [9, 13, 32],
                             *([c] for c in _SIGNS)], 1):
    _GROUP[list(_codes)] = _n
_GROUPS = _GROUP.max() + 1
FEATURES = _GROUPS + 6


class Classifier(NamedTuple):
    """A linear model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @property
    def informed(self) -> bool:
        """Whether there were texts to learn from; if not, all texts have the same score."""
        return bool(self.weights[:-1].any())

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return _sigmoid(_with_constant((features - self.mean) / self.scale) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def describe(texts: pa.Array) -> np.ndarray:
    """Features of each text: roots of the shares of byte groups and of repeated words, and its size."""
    out = []
    for block in words.blocks(texts, words.SPACED, block_bytes=1 << 20):
        sizes, counts = np.diff(block.limits), block.counts
        row = np.repeat(np.arange(block.texts) * _GROUPS, sizes)
        groups = np.bincount(row + _GROUP[block.data], minlength=block.texts * _GROUPS).reshape(block.texts, _GROUPS)
        repeats = []
        for back in (1, 2, 3):
            same = np.zeros(len(block.hashes), dtype=bool)
            same[back:] = block.hashes[back:] == block.hashes[:-back]
            same &= np.arange(len(same)) - np.repeat(block.bounds[:-1], counts) >= back
            repeats.append(np.diff(np.r_[0, np.cumsum(same)][block.bounds]) / np.maximum(counts, 1))
        letters = groups[:, 1] + groups[:, 2]
        out.append(np.column_stack([np.sqrt(groups / np.maximum(sizes, 1)[:, None]), np.sqrt(np.array(repeats)).T,
                                    groups[:, 1] / np.maximum(letters, 1), np.log1p(counts),
                                    np.log1p(sizes / np.maximum(counts, 1))]))
    return np.concatenate(out) if out else np.zeros((0, FEATURES))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05,
        decay: float = 1e-4) -> Classifier:
    """Minimise the non-negative risk by gradient steps; `prior` is the share of good texts among all."""
    both = np.vstack([good, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = (_with_constant((x - mean) / scale) for x in (good, unlabelled))
    weights, first, second = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        fp, fu = p @ weights, u @ weights
        bad_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        of_bad = u.T @ _sigmoid(fu) / len(u) - prior * (p.T @ _sigmoid(fp)) / len(p)
        of_good = -prior * (p.T @ _sigmoid(-fp)) / len(p)
        # Below zero the estimate for bad texts has been overfitted; steps then lead back up.
        gradient = (of_good + of_bad if bad_risk >= 0 else -of_bad) + decay * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Classifier(mean, scale, weights)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold whose labels are never learnt from; without an id it does."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(True))


def _sampled(rows: DataFrame, size: int) -> DataFrame:
    """About `size` rows, or all if there are fewer, chosen by a hash of their document's id."""
    share = size / max(size, rows.count())
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def _features(texts: DataFrame) -> np.ndarray:
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([describe(batch.column(0)).tobytes()], pa.binary())], names=["f"])

    found = [np.frombuffer(r["f"]) for r in texts.mapInArrow(run, "f binary").collect()]
    return np.concatenate([*found, np.zeros(0)]).reshape(-1, FEATURES)


def train(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> Classifier:
    """Learn from the documents outside the held-out fold.

    `labels` has doc_id and quality, 1 for good.  The share of good texts is
    estimated as that among all labels outside the fold, null ones aside.  At
    most about `training_texts` good and as many unlabelled texts are read.
    Without any good text every text scores the estimated share.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull())
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    prior = 0.5 if prior is None else min(max(prior, 0.01), 0.99)
    texts = text_column(documents.select("doc_id", "text"), "text")
    chosen = _sampled(known.where("quality = 1").select("doc_id").distinct(), training_texts)
    good = _features(texts.join(chosen, "doc_id", "left_semi").select("text"))
    unlabelled = _features(_sampled(texts.where(~held_out()), training_texts).select("text"))
    if not len(good) or not len(unlabelled):
        constant = np.zeros(FEATURES + 1)
        constant[-1] = np.log(prior / (1 - prior))
        return Classifier(np.zeros(FEATURES), np.ones(FEATURES), constant)
    return fit(good, unlabelled, prior)


def score_quality(documents: DataFrame, classifier: Classifier, text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Every row with the probability that its text is good and 1 or 0 for reaching the threshold.

    Null and empty texts are scored as texts without content.  Input columns named like a result give way to it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        scores = shared.value.score(describe(batch.column(text)))
        return {"score": pa.array(scores, pa.float64()), "predicted": pa.array((scores >= threshold).astype(np.int32))}

    return with_results(text_column(documents, text), RESULTS, score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, from a classifier trained on the labelled ones."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    classifier = train(documents, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(documents, classifier).select("doc_id", held_out().alias("held_out"), "score", "predicted")
