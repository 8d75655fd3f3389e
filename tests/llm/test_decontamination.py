import random
import re

import numpy as np
import pytest

from cepmill.llm.decontamination import (
    flag_contamination,
    longest_match_per_item,
    find_verbatim_matches,
)
from cepmill.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
)
from tests.support import make_df, values

BENCHMARK_SCHEMA = "item_id long, text string, matches string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(text, items, window):
    tokens, matches = tokenize(text), set()
    for item_id, item_tokens in (
        (str(key), tokenize(item_text)) for key, item_text in items
    ):
        for start, item_start in np.ndindex(len(tokens), len(item_tokens)):
            is_equal = [
                a == b for a, b in zip(tokens[start:], item_tokens[item_start:])
            ]
            length = [*is_equal, False].index(False)
            extends_left = (
                start
                and item_start
                and tokens[start - 1] == item_tokens[item_start - 1]
            )
            if length >= min(window, len(item_tokens)) and not extends_left:
                matches.add((start, length, item_id, item_start))
    return sorted(matches)


@pytest.mark.parametrize("vocabulary", [1, 2, 9])
def test_suffixes_are_sorted_up_to_their_separator(vocabulary):
    tokens = [*random.Random(1).choices([-1, *[*range(vocabulary)] * 20], k=500), -1]
    order = SuffixArray(np.array(tokens)).order
    suffixes = [tokens[start : tokens.index(-1, start)] for start in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == [i for i, token in enumerate(tokens) if token >= 0]


def test_fully_copied_long_item_yields_single_maximal_match():
    tokens = np.append(np.random.default_rng(1).integers(0, 500, 20_000), -1)
    matches = SuffixArray(tokens).maximal_matches(
        tokens, np.arange(19_988), np.full(19_988, 13)
    )
    assert matches.tolist() == [[0], [0], [20_000]]


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_finds_all_maximal_matches_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(2)
    items = [(i, random_text(rng, rng.randrange(3, 20), 3)) for i in range(12)]
    items += [(20, None), (21, "?!"), (22, "X"), (22, "w0 " * 12), items[0]]
    texts = [*(random_text(rng, rng.randrange(60), 3) for _ in range(40)), "W0, " * 30]
    texts += EDGE_CASE_TEXTS
    matches_df = find_verbatim_matches(
        make_corpus(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, items),
        6,
        block_bytes,
    )
    for row, text in zip(
        collect_sorted_by_id(flag_contamination(matches_df)), texts, strict=True
    ):
        expected = brute_force_matches(text, items, 6)
        assert [tuple(match.values()) for match in row["matches"]] == expected
        assert row["n_words"] == len(tokenize(text))
        assert row["n_hit"] == len(
            {m[0] + offset for m in expected for offset in range(m[1])}
        )
        assert row["item_ids"] == sorted({match[2] for match in expected})


def test_flags_contamination_at_five_percent_overlap(spark):
    rng = random.Random(3)
    item_tokens = [f"item{i}" for i in range(30)]
    ngram_12 = " ".join(item_tokens[:12])
    ngram_13 = "-".join(item_tokens[4:17]).upper()
    texts = [
        f"{ngram_13} {random_text(rng, 247)}",
        f"{ngram_13} {random_text(rng, 248)}",
        ngram_12,
        f"{random_text(rng, 900_000)} {' '.join(item_tokens)}",
        "no id",
    ]
    items = make_df(
        spark, BENCHMARK_SCHEMA, [(7, " ".join(item_tokens)), (None, "no id")]
    )
    matches_df = find_verbatim_matches(make_corpus(spark, texts), items)
    actual = collect_sorted_by_id(flag_contamination(matches_df))
    assert [row["contaminated"] for row in actual] == [True, False, False, False, True]
    assert [row["longest_match"] for row in actual] == [13, 13, 0, 30, 2]
    assert [row["item_ids"] for row in actual] == [["7"], ["7"], [], ["7"], []]
    longest_matches = values(
        longest_match_per_item(matches_df), "item_id", "doc_id", "start"
    )
    assert longest_matches == [(None, 4, 0), ("7", 3, 900_000)]


def test_empty_benchmark_flags_no_documents(spark):
    matches_df = find_verbatim_matches(
        make_corpus(spark, ["a b", None]), make_df(spark, BENCHMARK_SCHEMA)
    )
    assert values(flag_contamination(matches_df), "n_words", "contaminated") == [
        (0, False),
        (2, False),
    ]
