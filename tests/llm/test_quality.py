import random

import numpy as np
import pyarrow as pa
import pytest

from cepmill.llm.additive_model import AdditiveModel
from cepmill.llm.quality import (
    FEATURES,
    train_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
)
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, quality int, text string"


def test_pairwise_interaction_learns_xor():
    features = np.random.default_rng(1).random((4000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    pairwise_model = AdditiveModel.fit(features[:3000], labels[:3000], pairs=1)
    assert (1, 3) in pairwise_model.tables and held_out_accuracy(pairwise_model) > 0.97
    assert (
        held_out_accuracy(AdditiveModel.fit(features[:3000], labels[:3000], pairs=0))
        < 0.6
    )


def test_model_fits_non_monotonic_relationship():
    rng = np.random.default_rng(2)
    features = rng.random((20_000, 1))
    true_probabilities = np.where(abs(features[:, 0] - 0.5) < 0.2, 0.9, 0.2)
    model = AdditiveModel.fit(
        features, (rng.random(20_000) < true_probabilities).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.06


def test_features_are_computed_independently_per_document():
    features = extract_text_features(pa.array(["go", "Go go\ngo stop!", "", "stop!"]))
    actual = {
        name: value for name, value in zip(FEATURES, features[1], strict=True) if value
    }
    char_counts = {"lower_case": 9, "upper_case": 1, "spaces": 2}
    char_counts |= {"line_breaks": 1, "exclamations": 1}
    word_stats = {"word_length": 11, "short_words": 3, "doubled_words": 2}
    word_stats |= {
        "repeated_1": 2,
        "most_frequent_1": 2,
        "repeated_2": 1,
        "most_frequent_2": 1,
    }
    expected = {name: n / 14 for name, n in char_counts.items()} | {"words": 4}
    assert actual == pytest.approx(
        expected | {name: n / 4 for name, n in word_stats.items()}
    )
    assert not features[2].any()


def test_detects_low_quality_text_even_late_in_long_document(spark):
    rng = random.Random(3)
    texts = [random_text(rng, rng.randrange(30, 90)) for _ in range(300)]
    texts = [
        text if n % 3 else text.replace(" ", "$$$ ") for n, text in enumerate(texts)
    ]
    texts.append(
        f"{random_text(rng, 2000)} {random_text(rng, 200_000).replace(' ', '$$$ ')}"
    )
    docs = make_corpus(spark, [*texts, *EDGE_CASE_TEXTS])
    labels = make_df(spark, LABELS_SCHEMA, [(n, min(n % 3, 1)) for n in range(200)] * 2)
    actual = collect_sorted_by_id(
        score_quality(docs, train_quality_model(docs, labels, sample_rows=150))
    )
    assert [row["predicted"] for row in actual[200:301]] == [
        min(n % 3, 1) for n in range(200, 301)
    ]
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert actual[301]["score"] == actual[302]["score"]


def test_invalid_labels_yield_neutral_scores(spark):
    docs = make_corpus(spark, ["a", "b c", None])
    labels = make_df(
        spark, LABELS_SCHEMA, [(0, None), (1, 0), (1, 1), (2, 5), (None, 0), (9, 0)]
    )
    scores = score_quality(docs, train_quality_model(docs, labels))
    assert values(scores, "score", "predicted") == [(0.5, 1)] * 3
