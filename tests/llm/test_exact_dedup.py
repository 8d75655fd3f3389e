import random
import re

from cepmill.llm import exact_dedup
from cepmill.llm.corpus import deduplicate_by_id, exclude_ids
from cepmill.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    make_corpus,
)
from tests.support import make_single_column_df, make_df, values


def assert_groups_match_brute_force(spark, texts, block_bytes):
    normalised = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = [(normalised.index(text), normalised.count(text)) for text in normalised]
    actual = collect_sorted_by_id(
        find_exact_duplicates(make_corpus(spark, texts), block_bytes)
    )
    assert [(row["keep_id"], row["group_size"]) for row in actual] == expected
    assert all(row["kept"] == (row["keep_id"] == row["doc_id"]) for row in actual)
    assert len({row["identity"] for row in actual}) == len(set(normalised))


def test_deduplicates_edge_case_and_very_long_texts(spark):
    long_text = "é" * 70_000
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + "x",
        "x" + long_text[1:],
        " ",
        "a  b",
        "a\nb",
        "a b ",
        "A b",
    ]
    assert_groups_match_brute_force(spark, texts, 2**15)


def test_identities_are_distinct_when_all_blocks_share_a_bucket(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 1)
    monkeypatch.setattr(exact_dedup, "_CHUNK_BYTES", 200)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(11))) for _ in range(400)]
    assert_groups_match_brute_force(spark, texts + ["abababab"] * 200, 2)


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, None), (None, "c")]
    for input_rows in (rows, rows[::-1]):
        deduplicated = deduplicate_by_id(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
        assert values(deduplicated, "doc_id", "text") == [(1, "a"), (2, None)]


def test_exclude_ids_preserves_schema_without_broadcast(spark, tight_limits):
    docs = make_corpus(spark, ["a", "b", "c"])
    filtered = exclude_ids(docs, make_single_column_df(spark, "doc_id long", 1, 7))
    assert filtered.dtypes == docs.dtypes
    assert values(filtered, "doc_id", "listed") == [(0, "extra"), (2, "extra")]
