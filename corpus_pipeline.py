"""Five-stage pipeline that turns raw documents into an ordered training mix.

Each stage takes (spark, docs, data directory). Its output is written to shared storage and read
back as the next stage's input, so losing an executor recomputes at most part of one stage.
The first four stages filter rows and preserve all columns. See `cepmill.llm` for edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from cepmill.llm import mixing
from cepmill.llm.decontamination import drop_contaminated
from cepmill.llm.exact_dedup import drop_exact_duplicates
from cepmill.llm.language import filter_by_language, train_language_models
from cepmill.llm.near_dedup import drop_near_duplicates
from cepmill.llm.queries import CURRICULUM, read_table
from cepmill.scratch import save


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the `lang` labels and drop documents with no confident prediction.

    Null texts and texts without letters are dropped. Unlabelled documents are scored as usual.
    Scores are relative, so text in an unseen language may be classified as the closest known one.
    """
    return filter_by_language(docs, train_language_models(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the lowest ID. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per cluster at 80% five-word shingle similarity. Empty texts are kept."""
    return drop_near_duplicates(docs, shingle=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document draw, in training order, with `epoch`, `words` and `position`.

    Null is treated as its own source. Documents with no words are never sampled.
    """
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(
        sizes, mixing.assign_schedules_round_robin(sizes, CURRICULUM)
    )
    return mixing.build_training_order(docs, plan)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = save(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
