"""A weakly supervised quality classifier that needs no manual labels.

Heuristic rules vote on each document or abstain. Expectation-maximisation estimates each rule's accuracy from their
agreement across the corpus (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). The posteriors are used
to train a logistic regression on hashed words, which can also score documents on which all rules abstain.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.frames import word_shapes, select_id_and_text
from viewtide.llm.labellers import (
    heuristic_votes,
    is_abusive,
    learn_insults,
    word_counts,
)
from viewtide.workspace import materialize

# The driver only collects the document count per vote pattern, which is at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10


@dataclass(frozen=True)
class QualityModel:
    """Estimated labeller accuracies and the fitted scorer, which is None if no labeller voted on any document."""

    accuracies: dict[str, float]
    scorer: LogisticRegressionModel | None


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    max_training_rows: int = 20_000,
    num_features: int = 1 << 15,
) -> QualityModel:
    """Estimate the labellers' accuracies on all ``docs``, and fit the scorer to their posteriors.

    ``labellers`` are vote expressions over ``word_counts`` and default to ``heuristic_votes``. Null or 0 abstains.
    The scorer is trained on a hash-based sample of at most ``max_training_rows`` distinct texts, so duplicates
    count once. Document ids are not used.
    """
    votes = heuristic_votes() if labellers is None else labellers
    if not 0 < len(votes) <= MAX_LABELLERS:
        raise ValueError(f"Give from 1 to {MAX_LABELLERS} labellers.")
    pattern = F.array(
        *(F.coalesce(F.signum(vote).cast("int"), F.lit(0)) for vote in votes.values())
    )
    texts = select_id_and_text(docs).select("text")
    pattern_counts = sorted(
        word_counts(texts).groupBy(pattern.alias("votes")).count().collect()
    )
    patterns = np.array([row["votes"] for row in pattern_counts]).reshape(
        -1, len(votes)
    )
    counts = np.array([row["count"] for row in pattern_counts])
    accuracies = estimate_accuracies(patterns, counts)
    sample = word_counts(
        _sample_by_hash(texts, int(counts.sum()), max_training_rows).withColumn(
            "example", F.col("text")
        )
    )
    scorer = _fit_scorer(
        sample.select(F.col("example").alias("text"), pattern.alias("votes")),
        accuracies,
        num_features,
    )
    return QualityModel(dict(zip(votes, accuracies.tolist())), scorer)


def fit_insults(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> list[str]:
    """Learn corpus-specific insults from at most ``max_training_rows`` rows of ``labels`` (``doc_id``, ``toxic``).

    Labels are sampled by hash. Null, duplicate and unmatched labels are ignored. Returns an empty list if none remain.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    sampled_labels = _sample_by_hash(
        valid_labels, valid_labels.count(), max_training_rows
    )
    return learn_insults(
        select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    insults: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` in [0, 1], and ``kept`` flag (``score >= threshold``).

    Null and blank texts score 0. If the model has no scorer, all other texts score 0.5. Toxicity is independent of
    writing quality, so ``toxic`` separately flags common English insults and the ``insults`` from ``fit_insults``.
    """
    df, score = select_id_and_text(docs), F.lit(0.5)
    if model.scorer:
        df = model.scorer.transform(_add_features(df, model.scorer.numFeatures))
        score = F.round(vector_to_array(F.col("probability"))[1], 6)
    score = F.when(F.col("text").rlike(r"\S"), score).otherwise(0.0)
    scored = df.select(
        "doc_id",
        score.alias("score"),
        is_abusive(F.col("text"), insults).alias("toxic"),
    )
    return scored.select(
        "doc_id", "score", (F.col("score") >= threshold).alias("kept"), "toxic"
    )


def estimate_accuracies(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> np.ndarray:
    """Estimate each labeller's accuracy, excluding abstentions, from the document count per vote pattern.

    Assumes equal class priors and that no labeller is worse than chance, which determines which class is the good
    one. A labeller that always abstains keeps its prior accuracy.
    """
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    for _ in range(max_iter):
        p_good = 1 / (1 + np.exp(-patterns @ _log_odds(accuracies)))
        expected_correct = (counts * p_good) @ (patterns > 0) + (
            counts * (1 - p_good)
        ) @ (patterns < 0)
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (patterns != 0) + _PRIOR_VOTES
        )
        prev_accuracies = accuracies
        accuracies = np.maximum(estimate, 0.5)
        if np.abs(accuracies - prev_accuracies).max() < 1e-9:
            break
    return accuracies


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sample_by_hash(df: DataFrame, total_rows: int, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows, filtering on the hash first to avoid shuffling the full corpus."""
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 52)) / (1 << 52)
    candidates = materialize(
        df.filter(hash_fraction * total_rows < sample_size).distinct()
    )
    cutoff = (
        candidates.select(hash_fraction.alias("lot"))
        .orderBy("lot")
        .limit(sample_size)
        .agg(F.max("lot"))
        .first()[0]
    )
    return candidates.filter(hash_fraction <= F.lit(cutoff))


def _add_features(df: DataFrame, num_features: int) -> DataFrame:
    tokens = df.withColumn("tokens", word_shapes(F.col("text")))
    counts = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=num_features
    ).transform(tokens)
    return Normalizer(inputCol="counts", outputCol="features").transform(counts)


def _fit_scorer(
    sample: DataFrame, accuracies: np.ndarray, num_features: int
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on soft labels: each text appears once per class, weighted by its posterior."""
    features_df = materialize(
        _add_features(sample, num_features).select("votes", "features")
    )
    logit = sum(
        F.col("votes")[i] * weight
        for i, weight in enumerate(_log_odds(accuracies).tolist())
    )
    p_good = 1 / (1 + F.exp(-logit))
    examples = features_df.filter(F.exists("votes", lambda vote: vote != 0)).select(
        "features", F.posexplode(F.array(1 - p_good, p_good)).alias("label", "weight")
    )
    estimator = LogisticRegression(
        weightCol="weight", family="binomial", regParam=0.01, maxIter=30
    )
    return None if examples.isEmpty() else estimator.fit(examples)
