"""Fit a logistic regression on the train split, score all rows and evaluate on the test split."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, when

from cepmill.scratch import materialize_with_metrics, new_scratch_path

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

_SCORE_BINS = 1000


class EvaluationMetrics(NamedTuple):
    """Model metrics on the test split. Undefined metrics are None."""

    positives: int
    negatives: int
    area_under_roc: float | None
    accuracy: float | None


class ScoringResult(NamedTuple):
    """The examples with their `score`, and the evaluation metrics for the test split."""

    rows: DataFrame
    quality: EvaluationMetrics


def assign_train_test_split(split_key: Column, modulus: int) -> Column:
    """Assign multiples of `modulus` to the test split and all other keys to the train split."""
    return when(split_key % modulus == 0, TEST).otherwise(TRAIN)


def train_and_score(
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    hash_bits: int,
    ridge: float = 1.0,
) -> ScoringResult:
    """Predict the probability that the boolean `label` is true, fitting on the train split only.

    Numeric features are continuous and string features are categorical. Feature hashing handles
    nulls and unseen categories. `ridge` is the precision of a Gaussian prior on the weights.
    """
    is_train = col("data_split") == TRAIN
    examples, train_counts = materialize_with_metrics(
        examples, rows=count_if(is_train), positives=count_if(is_train & col(label))
    )
    if 0 < train_counts["positives"] < train_counts["rows"]:
        hasher = FeatureHasher(
            numFeatures=2**hash_bits, inputCols=features, outputCol="features"
        )
        hashed = hasher.transform(examples)
        model = _fit(hashed.filter(is_train), label, ridge / train_counts["rows"])
        # Round to nine decimals to mask floating-point noise from gradient aggregation order.
        score = F.round(vector_to_array("probability")[1], 9)
        scored = model.transform(hashed).select(*examples.columns, score.alias("score"))
    else:
        scored = examples.withColumn(
            "score", lit((train_counts["positives"] + 1) / (train_counts["rows"] + 2))
        )

    metrics = evaluate(scored.filter(col("data_split") == TEST), label)
    log.info("model of %s on test rows: %s", label, metrics)
    return ScoringResult(scored, metrics)


def evaluate(scored: DataFrame, label: str) -> EvaluationMetrics:
    """Compute metrics from a `score` histogram of at most 1,001 bins, avoiding a global sort."""
    histogram = (
        scored.groupBy(floor(col("score") * _SCORE_BINS))
        .agg(count_if(label), count_if(~col(label)))
        .collect()
    )
    positives = negatives = correct = concordant_pairs = 0
    for score_bin, bin_positives, bin_negatives in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        correct += bin_positives if score_bin >= _SCORE_BINS / 2 else bin_negatives
        positives += bin_positives
        negatives += bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    accuracy = correct / (positives + negatives) if histogram else None
    return EvaluationMetrics(positives, negatives, auc, accuracy)


def _fit(train_df: DataFrame, label: str, reg_param: float) -> LogisticRegressionModel:
    """Fit a model, then save and reload it so its training summary is not sent to executors."""
    estimator = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4)
    path = new_scratch_path(train_df.sparkSession, f"model_of_{label}")
    estimator.fit(train_df.withColumn("label", col(label).cast("double"))).save(path)
    return LogisticRegressionModel.load(path)
