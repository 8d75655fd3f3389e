"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only DataFrame functions.

Masking an identifier is not enough if it can be inferred from the surrounding words. This
disclosure risk is estimated from the corpus. With probabilities measured as fractions of all
documents, the disclosure score of a term t for a protected entity c is

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

which is 0 if they are independent and 1 if t never occurs without c. A term that exceeds the
threshold is generalised to its stem, or removed if the stem also exceeds it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    flatten,
    inline,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from cepmill.functions.evaluation import evaluate_once
from cepmill.llm.corpus import prepare_texts
from cepmill.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from cepmill.llm.spans import find_spans, replace_spans, drop_overlapping_spans
from cepmill.scratch import materialize
from cepmill.skew.joins import salted_join

GENERALISED, REMOVED = "generalised", "removed"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_STEM_LENGTH = 3


def sanitize(
    docs: DataFrame,
    names: Sequence[str] = (),
    max_disclosure: float = 0.9,
    min_support: int = 2,
) -> DataFrame:
    """Mask identifiers and `names`, along with terms in the same document that would reveal them.

    A term reveals an entity if its disclosure score exceeds `max_disclosure` and they co-occur in
    at least `min_support` distinct texts. Documents without entities are unchanged.

    Returns one row per document with `doc_id`, the sanitised `text`, and `spans` (kind, start, end)
    as code point offsets into the input, sorted by start and then kind. Null text becomes an empty
    string. An entity present in every document carries no information, so no term discloses it.
    Rows with a null id are dropped, ids are deduplicated, and other columns are ignored.
    """
    texts = prepare_texts(docs).withColumn("text", make_valid_utf8("text"))
    annotated = texts.withColumn(
        "spans", evaluate_once(find_identifiers(col("text"), names))
    )
    has_entity = size("spans") > 0
    entity_docs = materialize(
        annotated.filter(has_entity).withColumn("digest", sha2("text", 256))
    )
    # Process each distinct text once, but still count duplicates in the statistics.
    distinct_texts = materialize(
        entity_docs.groupBy("digest").agg(
            *(first(name).alias(name) for name in annotated.columns),
            count("*").alias("copies")
        )
    )
    masked = _mask_texts(
        distinct_texts,
        _find_revealing_terms(texts, distinct_texts, max_disclosure, min_support),
    )
    digest_counts = distinct_texts.withColumnRenamed("copies", "count")
    changed = salted_join(
        entity_docs.select("doc_id", "digest"),
        masked,
        ["digest"],
        "inner",
        digest_counts,
    )
    output_spans = transform(
        "spans",
        lambda span: struct(
            *(span[key].alias(key) for key in ("kind", "start", "end"))
        ),
    )
    # Re-read documents without entities to avoid shuffling them.
    unchanged = annotated.filter(~has_entity)
    return (
        changed.drop("digest").unionByName(unchanged).withColumn("spans", output_spans)
    )


def _mask_texts(distinct_texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Mask identifiers and revealing terms, dropping term spans that overlap an identifier."""
    merged_spans = sort_array(concat("spans", coalesce("terms", array())))
    filtered_spans = drop_overlapping_spans(
        col("spans"), lambda span: span.kind.isin(GENERALISED, REMOVED)
    )
    return (
        distinct_texts.join(terms, "doc_id", "left")
        .withColumn("spans", evaluate_once(merged_spans))
        .withColumn("spans", evaluate_once(filtered_spans))
        .withColumn("text", replace_spans(col("text"), col("spans"), _replacement_text))
        .select("digest", "text", "spans")
    )


def _find_revealing_terms(
    texts: DataFrame, distinct_texts: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return each document's `terms`: the spans of terms that reveal one of its entities."""
    candidate_docs = _with_recurring_entities(distinct_texts, min_support)
    cooccurrences = candidate_docs.select(
        "doc_id", "copies", "entities", _explode_term_forms()
    ).select("doc_id", "copies", "form", inline("entities"))
    risky_pairs = materialize(
        _compute_disclosure_scores(texts, cooccurrences, min_support)
        .filter(col("disclosure") > max_disclosure)
        .select("entity", "form", "count")
    )
    risky_forms = (
        salted_join(
            cooccurrences,
            risky_pairs,
            ["entity", "form"],
            "inner",
            key_counts=risky_pairs,
        )
        .select("doc_id", "form")
        .distinct()
    )
    risky_stems = risky_forms.select(
        "doc_id", col("form").alias("stem"), lit(REMOVED).alias("kind")
    )
    span = struct(
        "start",
        lit(len(IDENTIFIER_KINDS) + 1).alias("rank"),
        "end",
        coalesce("kind", lit(GENERALISED)).alias("kind"),
        col("stem").alias("entity"),
    )
    return (
        candidate_docs.select("doc_id", inline(find_spans(col("text"), _TERM_PATTERN)))
        .withColumns({"form": lower("value"), "stem": _stem(lower("value"))})
        .join(risky_forms, ["doc_id", "form"])
        .join(risky_stems, ["doc_id", "stem"], "left")
        .groupBy("doc_id")
        .agg(collect_list(span).alias("terms"))
    )


def _with_recurring_entities(distinct_texts: DataFrame, min_support: int) -> DataFrame:
    """Add the `entities` (entity, with_entity) that meet `min_support`; drop documents with none.

    Entities that occur in exactly the same texts, as in a contact list, have identical statistics
    and are merged into one.
    """
    entity_name = explode(array_distinct("spans.entity")).alias("name")
    mentions = distinct_texts.select("doc_id", "copies", entity_name)
    doc_set_hash = bit_xor(xxhash64("doc_id")).alias("entity")
    doc_count = F.sum("copies").alias("with_entity")
    recurring = _aggregate_with_min_support(
        mentions.groupBy("name"), min_support, doc_set_hash, doc_count
    )
    entities = (
        salted_join(mentions, recurring, ["name"], "inner", key_counts=recurring)
        .groupBy("doc_id")
        .agg(collect_set(struct("entity", "with_entity")).alias("entities"))
    )
    return materialize(distinct_texts.drop("spans").join(entities, "doc_id"))


def _compute_disclosure_scores(
    texts: DataFrame, cooccurrences: DataFrame, min_support: int
) -> DataFrame:
    """Compute the co-occurrence `count` and `disclosure` score of each (entity, form) pair."""
    total_docs = float(texts.count())
    doc_frequencies = (
        texts.select(_explode_term_forms())
        .groupBy("form")
        .agg(count("*").alias("with_form"))
    )
    information_content = log(total_docs / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_form"))
    pairs = cooccurrences.groupBy("entity", "with_entity", "form")
    pair_counts = _aggregate_with_min_support(
        pairs, min_support, F.sum("copies").alias("with_both")
    )
    joined = salted_join(pair_counts, doc_frequencies, ["form"], "inner")
    return joined.withColumn("disclosure", try_divide(pmi, information_content))


def _aggregate_with_min_support(
    groups: GroupedData, min_support: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate the groups and keep those with a `count` of at least `min_support` texts."""
    aggregated = groups.agg(count("*").alias("count"), *agg_exprs)
    return materialize(aggregated.filter(col("count") >= min_support))


def _explode_term_forms() -> Column:
    """Explode the text's distinct lowercase terms and stems into a `form` column."""
    raw_terms = array_distinct(regexp_extract_all("text", lit(_TERM_PATTERN), 0))
    terms = transform(raw_terms, lambda term: lower(term))
    forms = flatten(transform(terms, lambda term: array(term, _stem(term))))
    return explode(array_distinct(forms)).alias("form")


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, _STEM_LENGTH), lit("*"))


def _replacement_text(span: Column) -> Column:
    label = concat(lit("["), upper(span.kind), lit("]"))
    return when(span.kind == GENERALISED, span.entity).otherwise(label)
