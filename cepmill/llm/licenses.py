"""Licence detection for file trees, using only built-in DataFrame functions.

Notices and licence files are matched to templates by the cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. A file without its own licence inherits from the licence file in the
nearest enclosing directory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    isnotnull,
    length,
    lit,
    log,
    lower,
    max_by,
    nvl,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cepmill.functions.evaluation import evaluate_once
from cepmill.llm.corpus import prepare_texts
from cepmill.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable, salted_join
from cepmill.skew.limits import repartition_for_parallelism
from cepmill.skew.ranking import first_per_key

# Reported for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)"
    r"(?:[-_](?:[\w-]|\.\d)*+)?(?:\.(?:txt|md|rst|lesser))?$"
)
# Keyword prefilter: passages with none of these are assumed not to state licence terms.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|distribut|released under"
    r"|cc(?:0|[ -]by)|gpl"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_WORD_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.5
) -> DataFrame:
    """Detect the licence of each file (doc_id, path, text) using `templates` (license, text).

    Returns `doc_id`, `path`, the `license`, its `basis` (own or inherited), and the match's
    `cosine` similarity and source file (`declared_in`). The last four are null if no licence
    applies.

    Candidate notices are paragraphs or lines with a keyword such as "license" or "copyright". If
    any template has no keyword, every paragraph and line is compared, which is much slower.

    An empty or unrecognised licence file yields NOASSERTION, overriding licences from parent
    directories. If a directory has several licence files, the best match is used, with ties broken
    by smallest id. Files with a null path neither inherit nor propagate a licence. Rows are
    deduplicated by id, those with a null id are dropped, and other columns are ignored.
    """
    files = prepare_texts(files, col("path").cast("string"))
    files = files.withColumn(
        "is_license_file", col("path").rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True)
    )
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    templates = templates.select("license", "text").dropna().distinct()
    pattern = (
        _LICENSE_KEYWORD_PATTERN
        if templates.filter(~templates.text.rlike(_LICENSE_KEYWORD_PATTERN)).isEmpty()
        else _WORD_PATTERN
    )
    matches = _find_best_matches(
        _extract_candidate_passages(files, pattern), templates, min_cosine
    )

    license_id = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    own_license = struct(
        license_id.alias("license"), "cosine", col("doc_id").alias("declared_in")
    )
    scanned = materialize(
        files.join(matches, "doc_id", "left").select(
            "doc_id",
            "path",
            "is_license_file",
            _parent_directory(col("path")).alias("directory"),
            when(license_id.isNotNull(), own_license).alias("own"),
        )
    )
    basis = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
    return (
        salted_join(scanned, _resolve_directory_licenses(scanned), ["directory"])
        .withColumns({"found": coalesce("own", "inherited"), "basis": basis})
        .select(
            "doc_id",
            "path",
            "found.license",
            "basis",
            "found.cosine",
            "found.declared_in",
        )
    )


def _extract_candidate_passages(files: DataFrame, pattern: str) -> DataFrame:
    """Extract all paragraphs and lines matching `pattern`, plus the full text of licence files."""
    text = col("text")
    parts = concat(split(text, _PARAGRAPH_BREAK_PATTERN), split(text, "\n"))
    notices = F.filter(parts, lambda part: part.rlike(pattern))
    passages = when(col("is_license_file"), array_append(notices, text)).otherwise(
        notices
    )
    candidates = repartition_for_parallelism(
        files.filter(col("is_license_file") | text.rlike(pattern)), "doc_id"
    )
    return candidates.select(
        "doc_id", posexplode(array_distinct(passages)).alias("part", "text")
    )


def _find_best_matches(
    passages: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best-matching `license` and its `cosine` similarity per `doc_id`.

    Any licence grant takes precedence over "all rights reserved". A term's document frequency is
    the number of licences that use it, so a file's result is independent of the rest of the corpus.
    """
    num_licenses = templates.select("license").distinct().count()
    keyed_templates = templates.withColumn("template", xxhash64("text"))
    template_terms = materialize(_count_terms(keyed_templates, "license", "template"))
    doc_freqs = template_terms.groupBy("term").agg(
        count_distinct("license").alias("users")
    )
    doc_freq_lookup = LookupTable(doc_freqs, "term")

    def build_tfidf_vectors(
        counts: DataFrame, output_col: str, *keys: str
    ) -> DataFrame:
        idf = 1 + log((1 + num_licenses) / (1 + coalesce("users", lit(0))))
        weighted = doc_freq_lookup.attach_to(counts).withColumn(
            output_col, (1 + log("count")) * idf
        )
        l2_norm = sqrt(F.sum(col(output_col) ** 2).over(Window.partitionBy(*keys)))
        return weighted.select(
            *keys, "term", (col(output_col) / l2_norm).alias(output_col)
        )

    postings = LookupTable(
        build_tfidf_vectors(template_terms, "theirs", "license", "template"), "term"
    )
    vectors = build_tfidf_vectors(
        _count_terms(passages, "doc_id", "part"), "ours", "doc_id", "part"
    )
    similarities = (
        postings.attach_to(vectors, "inner")
        .groupBy("doc_id", "part", "license", "template")
        .agg(F.round(F.sum(col("ours") * col("theirs")), 9).alias("cosine"))
        .filter(col("cosine") >= min_cosine)
        .select("doc_id", "license", "cosine")
    )
    return first_per_key(
        similarities, ["doc_id"], [*_match_sort_keys(similarities), "license"]
    )


def _count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    normalised = replace(lower("text"), lit("licence"), lit("license"))
    words = col("words")
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        words, next_words, lambda left, right: concat(left, lit(" "), right)
    )
    return (
        texts.withColumn(
            "words",
            evaluate_once(regexp_extract_all(normalised, lit(_WORD_PATTERN), 0)),
        )
        .select(*keys, explode(concat(words, array_compact(bigrams))).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )


def _resolve_directory_licenses(scanned: DataFrame) -> DataFrame:
    """Resolve the `inherited` licence per `directory` from the nearest enclosing licence file."""
    declarations = scanned.filter("is_license_file").select(
        col("directory").alias("ancestor"), col("own").alias("inherited")
    )
    sort_keys = [
        *_match_sort_keys(declarations.inherited),
        declarations.inherited.declared_in,
    ]
    # Top-level directories are hot keys, which Spark splits only if both join sides are reshuffled.
    directory_licenses = materialize(
        first_per_key(declarations, ["ancestor"], sort_keys)
    )

    segments = split("directory", "/")
    ancestor_paths = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/")
    )
    ancestors = (
        scanned.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestor_paths))
    )
    candidates = salted_join(ancestors, directory_licenses, ["ancestor"], "inner")
    nearest_license = max_by("inherited", length("ancestor"))
    return candidates.groupBy("directory").agg(nearest_license.alias("inherited"))


def _match_sort_keys(match: DataFrame | Column) -> list[Column]:
    grants_no_rights = match["license"].isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    return [grants_no_rights, -nvl(match["cosine"], lit(0))]


def _parent_directory(path: Column) -> Column:
    """Return the parent directory in the form "/a/b", or an empty string for the root."""
    segments = split(path, "/")
    dir_names = F.filter(
        segments, lambda segment, i: (i < size(segments) - 1) & ~segment.isin("", ".")
    )
    return array_join(array_prepend(dir_names, ""), "/")
