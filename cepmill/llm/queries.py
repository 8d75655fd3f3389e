"""Named queries that apply the corpus operators to the tables in a data directory.

The input tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url, html). Texts and spans are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    sha2,
    size,
    transform,
    trim,
)

from cepmill.dataset import AS_OF
from cepmill.llm import decontamination, language, mixing, quality, warc
from cepmill.llm.corpus import collapse_whitespace, prepare_texts
from cepmill.llm.exact_dedup import find_exact_duplicates
from cepmill.llm.identifiers import IDENTIFIER_KINDS
from cepmill.llm.near_dedup import find_near_duplicates
from cepmill.llm.sanitization import sanitize
from cepmill.llm.substring_dedup import remove_repeated_passages
from cepmill.llm.warc_export import write_archives
from cepmill.scratch import new_scratch_path

# Weights at the start, middle and end of training. The schedules are decreasing, increasing and
# constant, with time-averaged weights of 3, 1 and 2.
CURRICULUM = ((4, 3, 2), (0.5, 0.75, 2), (2, 2, 2))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(3) == 1
    scores = quality.score_quality(
        docs, quality.train_quality_model(docs, labels.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20 or more words and summarize each document's remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    digest = sha2(trim(collapse_whitespace(deduped.text)), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make them seekable, and read them back as a page inventory."""
    stream_path = new_scratch_path(spark, "warc-streams")
    seekable_path = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), stream_path, AS_OF)
    report = warc.normalize_archives(spark, stream_path, seekable_path)
    if corrupt_archive := report.filter(isnotnull("problem")).first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.problem}")
    return warc.build_page_inventory(
        warc.read_records(warc.read_index(spark, seekable_path), seekable_path)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal identifiers in each document, along with terms that allow re-identification.

    Uses `min_support=1` because a word unique to one text is enough to find the original by search.
    """

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitize(read_table(spark, data_dir, "documents"), min_support=1).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(serialize_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle=2, threshold=0.8
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(collapse_whitespace(col("text")), 256).alias("text_sha256")
    digests = prepare_texts(docs).select("doc_id", digest)
    return find_exact_duplicates(docs).drop("identity").join(digests, "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix of 1.5 times the corpus size and list documents in order of first use."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        sizes, mixing.assign_schedules_round_robin(sizes, CURRICULUM)
    )
    sampled_words = aggregate(
        plan.draws.words, lit(0).cast("long"), lambda total, n: total + n
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        array_min(plan.draws.position).alias("first_position"),
        array_max(plan.draws.position).alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language identification on 80% of the documents and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = language.identify_languages(
        docs, language.train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(
        decontamination.find_verbatim_matches(docs, items)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
