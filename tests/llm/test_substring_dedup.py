import random

import numpy as np
import pytest

from cepmill.llm import recompression
from cepmill.llm.arrays import run_starts, mix64
from cepmill.llm.recompression import compute_window_anchors
from cepmill.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    words_of,
)


def removed_by_brute_force(texts, window):
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


def assert_dedup_matches_brute_force(spark, texts, window, **options):
    actual = collect_sorted_by_id(
        remove_repeated_passages(make_corpus(spark, texts), window, **options)
    )
    for row, text, removed_indices in zip(
        actual, texts, removed_by_brute_force(texts, window), strict=True
    ):
        words = words_of(text)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed_indices))
        assert words_of(row["text"]) == [
            word for n, word in enumerate(words) if n not in removed_indices
        ]
        assert {
            n for span in row["removed"] for n in range(span["start"], span["end"])
        } == removed_indices
        assert removed_indices or row["text"] == (text or "")
    return actual


@pytest.mark.parametrize("window", [2, 5, 20, 50])
@pytest.mark.parametrize("vocabulary", [1, 2, 3, 50])
def test_identical_windows_share_anchors_regardless_of_position(
    window, vocabulary, monkeypatch
):
    monkeypatch.setattr(recompression, "_SLICE", 997)
    rng = random.Random(window * vocabulary)
    words = rng.choices(range(vocabulary), k=200)
    while len(words) < 20_000:
        start = rng.randrange(len(words))
        words += words[start : start + rng.randrange(1, 90)] * rng.choice([1, 1, 4])
        words += rng.choices(range(vocabulary), k=rng.randrange(3))
    hashes, positions = compute_window_anchors(
        mix64(np.array(words, np.uint64) + 1), window
    )
    anchors = {}
    for start, anchor in enumerate(zip(hashes, positions - np.arange(len(positions)))):
        assert (
            anchors.setdefault(tuple(words[start : start + window]), anchor) == anchor
        )


def test_anchors_are_sparse_and_rarely_collide():
    words = np.random.default_rng(1).integers(1, 200, 50_000, np.uint64)
    hashes, _ = compute_window_anchors(mix64(words), 20)
    anchors = hashes[run_starts(hashes)]
    assert len(anchors) < len(words) / 7
    assert len(set(anchors)) > 0.99 * len(anchors)


def test_deduplicates_passages_at_window_size_boundary(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 200_000)
    partial_window, full_window = (
        " ".join(passage.split()[5 : 5 + size]) for size in (19, 20)
    )
    texts = [
        f"first {passage}",
        f"a\tb\n{full_window.replace(' ', chr(10))}\nc  d",
        f"a {partial_window} b",
        passage.upper(),
        "la " * 20,
        "li " * 21,
        "tick tock " * 40,
        long_text,
        f"{long_text[900_000:901_000]} {passage} end",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    actual = assert_dedup_matches_brute_force(spark, texts, 20)
    assert actual[1]["text"] == "a\tb\nc  d"


def test_handles_hot_anchors_and_periodic_texts(spark, tight_limits):
    rng = random.Random(3)
    footer = random_text(rng, 9)
    texts = [random_text(rng, rng.randrange(60), 3) for _ in range(100)]
    texts += [
        f"{random_text(rng, 8, 20)} {footer} {random_text(rng, 8, 20)}"
        for _ in range(100)
    ]
    assert_dedup_matches_brute_force(spark, texts, 10, hot_uses=4)
