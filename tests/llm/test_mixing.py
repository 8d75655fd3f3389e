import random
from collections import Counter

import numpy as np
import pytest

from cepmill.llm.mixing import (
    compute_document_sizes,
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    words_of,
)
from tests.support import make_df, session_settings, values

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def compute_reference_targets(sizes, weights):
    targets, uncapped = {}, set(sizes)
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining_budget * weights[s] / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        capped = {s: 2 * sizes[s] for s in uncapped if shares[s] > 2 * sizes[s]}
        if not capped:
            return targets | shares
        targets, uncapped = targets | capped, uncapped - set(capped)


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, tight_limits):
    rng = random.Random(1)
    source_names = ["", "B", "a", "empty", "hot", "é", "～", "😀", None]
    texts = [
        "",
        *EDGE_CASE_TEXTS,
        *("w " * rng.randrange(50) for _ in range(300)),
        "w " * 3000,
    ]
    sources = [
        "empty",
        *rng.choices(source_names, [1, 1, 3, 0, 9, 1, 4, 2, 2], k=len(texts) - 1),
    ]
    source_sizes = Counter()
    for source, text in zip(sources, texts):
        source_sizes[source] += len(words_of(text))
    targets = compute_reference_targets(
        source_sizes, dict(zip(source_names, [3, 1, 2] * 3))
    )

    sizes = compute_document_sizes(make_corpus(spark, texts, source=sources))
    schedules = assign_schedules_round_robin(sizes, [[3], [0, 2], [4, 1, 2]])
    plan = collect_sorted_by_id(plan_mix(sizes, schedules))
    sampled_words = Counter()
    for row, text in zip(plan, texts, strict=True):
        assert (row["size"], row["source_size"]) == (
            len(words_of(text)),
            source_sizes[row["source"]],
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert len(row["draws"]) <= 2 and all(
            d["words"] <= row["size"] for d in row["draws"]
        )
        sampled_words[row["source"]] += sum(draw["words"] for draw in row["draws"])
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_by_id(plan_mix(sizes.repartition(5), schedules)) == plan


def test_training_order_follows_schedules(spark):
    schedules = {"early": [2.0, 0.0], "late": [0.0, 0.0, 4.0], "steady": [1.0]}
    docs = make_corpus(spark, ["w " * 10] * 900, source=[*schedules] * 300)
    plan = plan_mix(
        compute_document_sizes(docs),
        make_df(spark, SCHEDULES_SCHEMA, schedules.items()),
    )
    rows = (
        build_training_order(docs, plan)
        .select("source", "position", "words", "count")
        .collect()
    )
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert {(row.words, row["count"]) for row in rows} == {(10, "extra")}
    for progress in np.linspace(0, 1, 9):
        counts = Counter(row.source for row in rows if row.position <= progress)
        expected_cdf = {
            "early": 1 - (1 - progress) ** 2,
            "late": max(2 * progress - 1, 0) ** 2,
            "steady": progress,
        }
        assert [counts[s] for s in expected_cdf] == pytest.approx(
            [450 * expected_cdf[s] for s in expected_cdf], abs=0.51
        )


def test_sources_without_positive_weight_have_zero_target(spark):
    sizes = compute_document_sizes(make_corpus(spark, ["w w"] * 5, source="abcde"))
    schedules = [
        ("a", [1.0]),
        ("a", [0.0]),
        ("b", []),
        ("c", [None, -1.0]),
        ("d", None),
    ]
    plan = plan_mix(sizes, make_df(spark, SCHEDULES_SCHEMA, schedules))
    assert values(plan, "source", "target") == [
        ("a", 4),
        *((source, 0) for source in "bcde"),
    ]
