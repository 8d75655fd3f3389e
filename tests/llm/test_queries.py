"""Tests for the named corpus queries and the pipeline against sample and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cepmill.llm import queries
from cepmill.llm.licenses import scan_licenses
from cepmill.registry import load_expected_sql
from cepmill.scratch import save
from tests.llm.support import DOCUMENTS_SCHEMA, make_corpus
from tests.llm.test_language import generate_text
from tests.support import make_arrow_table, assert_same_table, physical_plan, values

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
EXACT_QUERIES = [
    queries.exact_dedup,
    queries.substring_dedup,
    queries.near_dedup,
    queries.benchmark_overlap,
]
OTHER_QUERIES = [
    queries.quality_scores,
    queries.warc_round_trip,
    queries.personal_data,
    queries.source_mix,
    queries.language_id,
]


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(load_expected_sql(query)).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query, table, agreement",
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.language_id, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, table, agreement):
    joined = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, table), "doc_id"
    )
    is_correct = values(
        joined.where("held_out").selectExpr(f"{agreement} AS right"), "right"
    )
    assert len(is_correct) > 100 and sum(is_correct) >= 0.95 * len(is_correct)


def test_detects_pii_without_python_udfs(spark, data_dir):
    result = queries.personal_data(spark, data_dir)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = result.collect()
    for kind in ("email", "ip", "card", "phone"):
        counts = [row[f"n_{kind}"] for row in rows]
        assert any(counts) and counts == [row.spans.count(f"{kind}:") for row in rows]
    rows_with_terms = [
        row for row in rows if "generalised:" in row.spans or "removed:" in row.spans
    ]
    assert rows_with_terms
    assert all(
        row.n_email + row.n_ip + row.n_card + row.n_phone for row in rows_with_terms
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    jobs = [corpus_pipeline.run, *EXACT_QUERIES, *OTHER_QUERIES]
    jobs.append(lambda session, _: scan_licenses(make_corpus(session, [], path=[])))
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_texts = [
        generate_text("aa" if seed % 2 else "bb", 300, seed) for seed in range(12)
    ]
    clean_texts.append(generate_text("aa", 150_000, 50))
    benchmark_text = " ".join(
        random.Random(1).sample(generate_text("cc", 200).split(), 30)
    )
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["benchmark"], [(1, benchmark_text)]),
        tmp_path / "benchmark.parquet",
    )
    removed_by_stage = {
        "language_id": [None, "", "12 34", "日本語"],
        "exact_dedup": [clean_texts[0], clean_texts[1].replace(" ", "\n ")],
        "near_dedup": [f"take {clean_texts[2]}", clean_texts[3][30:].upper()],
        "decontamination": [f"{generate_text('aa', 300, 77)} {benchmark_text}"],
    }
    cases = [(None, text) for text in clean_texts]
    cases += [
        (stage, text) for stage, texts in removed_by_stage.items() for text in texts
    ]
    labels = ["bb", "aa"] * 6 + [None] * (len(cases) - 12)
    sources = ["x", "y", None] * len(cases)
    docs = make_corpus(spark, [text for _, text in cases], lang=labels, source=sources)

    columns, expected_ids = docs.columns, list(range(len(cases)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, str(tmp_path)), name)
        expected_ids = [doc_id for doc_id in expected_ids if cases[doc_id][0] != name]
        assert docs.columns == columns and values(docs, "doc_id") == expected_ids
    source_mix = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert sum(values(source_mix, "words")) == 1.5 * (12 * 300 + 150_000)
