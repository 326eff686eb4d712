"""Text quality by a regularised quadratic discriminant.

A document is described by a few shares of its whole text (capitals, digits,
symbols, distinct words ...), smoothed so that very short texts lean towards
usual values, and taken as log-odds so that they spread like normal variables.  Good
and poor documents each get a mean and a covariance; a covariance is shrunk
towards the one that both share and towards a round one.  The score is the
probability of the good class: the difference of the two log densities, each a
Mahalanobis distance by a Cholesky factor computed once when fitting.

Null texts count as empty; an empty text gets the score of usual shares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("capitals", "digits", "symbols", "shouts", "spaces", "distinct_words", "line_breaks", "repeats")

# Labelled documents that a fit reads at most; the ones with the smallest hash are taken.
FIT_DOCUMENTS = 20_000

_KIND = np.full(256, 5)
_KIND[[*range(65, 91)]] = 0
_KIND[[*range(48, 58)]] = 1
_KIND[[ord(c) for c in "#$%&*+/<=>@[]\\^_`{|}~"]] = 2
_KIND[[ord("!"), ord("?")]] = 3
_KIND[[9, 11, 12, 13, 32]] = 4
_KIND[10] = 6


def statistics(text: str | None) -> list[float]:
    """Smoothed log-odds of the shares named in ``FEATURES``; a tiny share counts as ``least``."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[np.arange(256)], np.bincount(raw, minlength=256), 7)
    words = (text or "").split()
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    n, w = len(raw), len(words)
    at_most = min(w, 10 * np.sqrt(w))

    def log_odds(part: float, whole: float, usual: float, weight: float = 20, least: float = 0.005) -> float:
        share = (part + weight * usual) / (whole + weight) * (1 - 2 * least) + least
        return float(np.log(share / (1 - share)))

    return [
        log_odds(kinds[0], n, 0.02, 150),
        log_odds(kinds[1], n, 0.0),
        log_odds(kinds[2], n, 0.0),
        log_odds(kinds[3], n, 0.0),
        log_odds(kinds[4], n, 0.15),
        # Longer texts repeat more of their words, so the square root of the length is their measure.
        log_odds(min(len(set(words)), at_most), at_most, 0.9),
        log_odds(kinds[6], n, 0.002),
        log_odds(repeats, w, 0.01),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per class (poor, good): log prior, mean, Cholesky factor of the covariance."""

    log_prior: np.ndarray
    mean: np.ndarray
    factor: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        log_density = []
        for prior, mean, factor in zip(self.log_prior, self.mean, self.factor):
            z = np.linalg.solve(factor, (x - mean).T)
            log_density.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (z**2).sum(0))
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = FIT_DOCUMENTS,
    to_pooled: float = 0.1,
    to_round: float = 0.02,
) -> QualityModel:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    At most ``max_documents`` labelled ids are read, so their list can be
    broadcast.  Means and covariances are sums that Spark aggregates.  Without
    usable labels of both classes, these are alike and every score is one half.
    """
    sample = (
        labels.filter("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    d = len(FEATURES)
    x = [F.col("x")[i] for i in range(d)]
    sums = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("quality", _statistics_of("text").alias("x"))
        .groupBy("quality")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(a) for a in x]).alias("first"),
            F.array(*[F.sum(a * b) for a in x for b in x]).alias("second"),
        )
        .collect()
    )
    n, first, second = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums:
        n[row.quality], first[row.quality], second[row.quality] = row.n, row.first, np.reshape(row.second, (d, d))
    if not n.all():
        # One class only (or none): nothing to tell apart.
        same = np.stack([np.eye(d)] * 2)
        return QualityModel(np.log([0.5, 0.5]), np.zeros((2, d)), same)
    mean = first / n[:, None]
    scatter = second - n[:, None, None] * mean[:, :, None] * mean[:, None, :]
    pooled = scatter.sum(0) / n.sum()
    factors = []
    for k in range(2):
        own = (1 - to_pooled) * scatter[k] / n[k] + to_pooled * pooled
        round_one = np.eye(d) * max(np.trace(own) / d, 1e-6)
        factors.append(np.linalg.cholesky((1 - to_round) * own + to_round * round_one))
    return QualityModel(np.log(n / n.sum()), mean, np.stack(factors))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Score column for a text column: 0 to 1, higher for good documents."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, len(FEATURES))))

    return score(text)


def _statistics_of(text: str) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return of(text)
