import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cepmill.llm import near_dedup
from cepmill.llm.components import connected_components
from cepmill.llm.near_dedup import find_near_duplicates
from cepmill.llm.odd_sketches import Banding, ShingleSets
from cepmill.llm.overlap_bound import find_distinctive_documents
from cepmill.llm.words import TokenizedTexts
from cepmill.skew.limits import MAX_GROUP_ROWS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    words_of,
)
from tests.support import make_df, session_settings, values


def get_shingles(text, size):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def assert_groups_match_brute_force(spark, texts, size, **options):
    shingles, labels = [get_shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    actual = collect_sorted_by_id(
        find_near_duplicates(make_corpus(spark, texts), size, **options)
    )
    assert [row["n_shingles"] for row in actual] == list(map(len, shingles))
    assert [row["component_id"] for row in actual] == labels
    assert [row["kept"] for row in actual] == [
        n == label for n, label in enumerate(labels)
    ]
    return labels


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def test_groups_match_brute_force_for_edge_cases_and_pair_at_threshold(spark):
    long_text = random_text(random.Random(1), 200_000)
    texts = [
        "a b c d e f",
        "A b c\nd e",
        "p q r s t",
        "p q r s",
        "X",
        "É",
        "é",
        long_text,
        long_text[9000:],
    ]
    labels = assert_groups_match_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 2
    )
    assert labels[:4] == [0, 0, 2, 3]


def test_finds_all_near_duplicates_in_skewed_buckets(spark, tight_limits):
    rng = random.Random(2)
    base_text = random_text(rng, 150)
    chain = [random_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # Most pairs of variants fall just below the similarity threshold, so matches are sparse.
    texts = [apply_random_edits(rng, base_text, rng.choice([3, 4])) for _ in range(120)]
    texts += (
        chain
        + [texts[0]] * 60
        + [apply_random_edits(rng, texts[1], 1) for _ in range(40)]
    )
    rng.shuffle(texts)
    labels = assert_groups_match_brute_force(spark, texts, 5, tile_bytes=30_000)
    assert 10 < len(set(labels)) < 115


def test_prunes_boilerplate_comparisons_without_losing_matches(
    spark, tight_limits, monkeypatch
):
    rng = random.Random(4)
    boilerplate = random_text(rng, 204)
    # Texts with a suffix of up to 50 words match the boilerplate alone, but not each other.
    suffix_lengths = [0, 30, 50, 51, *(rng.randrange(52, 60) for _ in range(250))]
    texts = [
        f"{boilerplate} {random_text(rng, num_words)}" for num_words in suffix_lengths
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[10:20]]
    original_block_pairs = near_dedup._block_pairs
    tile_dfs = []

    def block_pairs_spy(*args):
        tile_dfs.append(original_block_pairs(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(near_dedup, "_block_pairs", block_pairs_spy)
    labels = assert_groups_match_brute_force(spark, texts, 5, tile_bytes=2**14)
    assert labels[:4] == [0, 0, 0, 3]
    assert tile_dfs[0].count() < 2 * len(texts) * Banding.for_threshold(0.8).bands


def test_distinctiveness_counts_only_cross_component_overlap(spark):
    prefix = "a b c d e f g h"
    rows = [
        (0, 0, f"{prefix} p"),
        (1, 1, f"{prefix} q"),
        (2, 2, f"{prefix} r s"),
        (3, 2, f"{prefix} R s"),
        (4, 4, f"{prefix} t u"),
        (5, 5, f"{prefix} t v"),
        (6, 6, ""),
    ]
    docs = make_df(spark, "doc_id long, component long, text string", rows)
    assert values(find_distinctive_documents(docs, 1, Fraction(4, 5)), "doc_id") == [
        2,
        3,
    ]


@pytest.mark.parametrize(
    "threshold, error", [(0.5, 0.07), (0.8, 0.035), (0.95, 0.018), (1, 1e-9)]
)
def test_pairs_at_threshold_share_band_and_pass_sketch_filter(threshold, error):
    num_unshared = round(100 * (1 - threshold))
    texts = [
        " ".join(f"{pair_id}-{n}" for n in range(offset, offset + 200 - num_unshared))
        for pair_id in range(1500)
        for offset in (0, num_unshared)
    ]
    banding = Banding.for_threshold(threshold)
    band_keys, sketches = banding.summarize(
        ShingleSets.of(TokenizedTexts.of(pa.array(texts)), 1)
    )
    estimates = banding.similarity(sketches[::2], sketches[1::2])
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert estimates.min() >= banding.least_estimate()
    assert np.sqrt(np.mean((estimates - threshold) ** 2)) < error
    assert (
        np.median(banding.similarity(sketches[:-2], sketches[2:]))
        < banding.least_estimate()
    )


@pytest.mark.parametrize("block_rows", ["5", "1000"])
def test_connected_components_handles_long_chain_and_high_degree_star(
    spark, block_rows
):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    with session_settings(spark, {MAX_GROUP_ROWS: block_rows}):
        roots = values(
            connected_components(make_df(spark, "a long, b long", edges)), "*"
        )
    assert roots == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 140), 999)
    ]
