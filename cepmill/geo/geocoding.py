"""Fuzzy matching of directory records to gazetteer places."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    forall,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    mode,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    trim,
    when,
    zip_with,
)

from cepmill.functions.codes import CODE_PATTERN, digits_of, get_sector
from cepmill.functions.evaluation import evaluate_once
from cepmill.functions.streets import spell_out, without_street_type
from cepmill.functions.text import (
    NULL_TOKEN,
    edit_similarity,
    fold,
    null_if_empty,
    null_if_token,
)
from cepmill.geo.labels import STREET_KEYS, match_labels_to_streets
from cepmill.operators.enrich import Lookups, select_best_places, with_query_text
from cepmill.schemas import COORDINATE_FIELDS
from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.skew.joins import LookupTable
from cepmill.skew.limits import repartition_for_parallelism
from cepmill.skew.ranking import first_per_key
from cepmill.skew.thinning import bloom_prefilter

# Ordered from highest to lowest confidence.
MATCH_KINDS = (
    "exact",
    "normalized",
    "misspelt",
    "partial",
    "same_street",
    "label",
    "ambiguous",
)

_PLACE_COLUMNS = ("matched_text", "match_rank", *COORDINATE_FIELDS)
_MATCH_ORDER = ("match_rank", "matched_text")
_SECTOR_MODE_COLUMNS = {"city": "usual_city", "state": "usual_state"}


def match_normalized(lookups: Lookups) -> DataFrame:
    """Return the best place for records with no exact match, ignoring case, accents and spacing."""
    queries = (
        with_query_text(lookups.directory).select("zipcode", "query_text").distinct()
    )
    places = _prepare_places(lookups.gazetteer)
    unmatched = queries.join(
        places, queries.query_text == places.matched_text, "left_anti"
    )
    normalized_places = first_per_key(
        places.withColumn("folded", evaluate_once(fold(col("matched_text")))),
        ["folded"],
        _MATCH_ORDER,
    )
    return (
        unmatched.withColumn("folded", evaluate_once(fold(col("query_text"))))
        .join(normalized_places, "folded")
        .select("zipcode", *_PLACE_COLUMNS)
    )


def match_free_text(
    lookups: Lookups,
    labelled_places: DataFrame | None = None,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return the best matching place for each directory record, or nulls if there is none.

    `labelled_places` supplies extra places (place_id, place_text, latitude, longitude). Texts are
    compared after normalizing case, accents, punctuation and abbreviations, and their numbers must
    match. `match_kind` records how the place was matched:

    - "exact", "normalized": same zipcode and text, either verbatim or after normalization;
    - "misspelt": same zipcode, and its words have at least `min_similarity` to the record's;
    - "partial": same zipcode, and one text's words are a subset of the other's;
    - "same_street": a full-text match for the nearest other zipcode on the same street;
    - "label": a free-form reference to the record's street and city; see `geo.labels`;
    - "ambiguous": it matches several streets equally well, so its coordinates are set to null.
    """
    places = _prepare_places(lookups.gazetteer)
    texts = lookups.gazetteer.select(col("query_text").alias("matched_text"))
    if labelled_places is not None:
        rank = lit(1).alias("match_rank")
        extra_places = labelled_places.select(
            col("place_text").alias("matched_text"), rank, *COORDINATE_FIELDS
        )
        places = first_per_key(
            places.unionByName(extra_places), ["matched_text"], _PLACE_COLUMNS[1:]
        )
        texts = texts.unionByName(extra_places.select("matched_text"))
    records = LookupTable(_normalize_records(lookups.directory), "zipcode")
    texts_per_code = texts.groupBy(_extract_code().alias("zipcode")).count()
    places = records.attach_to(_normalize_places(places), key_counts=texts_per_code)
    places = _with_match_kind(places, min_similarity)
    places = materialize(
        places.drop("query_text", "district", *_SECTOR_MODE_COLUMNS.values())
    )

    is_full_match = (
        col("match_kind").isin("exact", "normalized", "misspelt").eqNullSafe(True)
    )
    labels = places.filter(~is_full_match).select(
        *_PLACE_COLUMNS, "known_text", "zipcode"
    )
    complete_records = _impute_city_and_state(records.rows).filter(
        "street != '' AND city != ''"
    )
    match_kind = when(col("is_ambiguous"), "ambiguous").otherwise("label")
    label_matches = match_labels_to_streets(
        labels, complete_records, min_similarity
    ).withColumn("match_kind", match_kind)
    full_matches = places.filter(is_full_match).withColumn(
        "match_kind", lit("same_street")
    )
    unmatched = complete_records.join(full_matches, "zipcode", "left_anti").select(
        "zipcode", *STREET_KEYS
    )
    unmatched, metrics = materialize_with_metrics(unmatched, count=count("*"))
    full_matches = bloom_prefilter(
        full_matches, unmatched, metrics["count"], STREET_KEYS
    )
    street_matches = _match_by_street(
        unmatched, full_matches.unionByName(label_matches, allowMissingColumns=True)
    )

    zipcode_matches = places.filter(isnotnull("match_kind"))
    matches = _select_best_matches(
        zipcode_matches.unionByName(street_matches, allowMissingColumns=True)
    )
    return records.rows.select("zipcode", "query_text").join(matches, "zipcode", "left")


def _prepare_places(gazetteer: DataFrame) -> DataFrame:
    return select_best_places(gazetteer).toDF(*_PLACE_COLUMNS)


def _normalize_records(directory: DataFrame) -> DataFrame:
    """Deduplicate and normalize records, adding the sector's mode for a missing city or state."""

    def sector_mode_if_missing(name: str) -> Column:
        value = null_if_empty(col(name))
        sector_mode = mode(value, deterministic=True).over(Window.partitionBy("sector"))
        return when(value.isNull(), sector_mode)

    text_columns = (*STREET_KEYS, "district")
    records = directory.select(
        "zipcode", *text_columns, get_sector(col("zipcode")).alias("sector")
    )
    records = repartition_for_parallelism(records, "sector").dropDuplicates(
        ["sector", "zipcode"]
    )
    normalized_columns = {
        name: spell_out(nvl(null_if_token(col(name)), lit(""))) for name in text_columns
    }
    records = with_query_text(records).withColumns(normalized_columns)
    return records.withColumns(
        {
            _SECTOR_MODE_COLUMNS[name]: sector_mode_if_missing(name)
            for name in _SECTOR_MODE_COLUMNS
        }
    ).drop("sector")


def _impute_city_and_state(records: DataFrame) -> DataFrame:
    """Fill a missing city or state with the mode of its sector (a range of 1,000 zipcodes)."""
    return records.withColumns(
        {
            name: coalesce(mode_column, name)
            for name, mode_column in _SECTOR_MODE_COLUMNS.items()
        }
    )


def _extract_code() -> Column:
    return null_if_empty(digits_of(regexp_extract("matched_text", CODE_PATTERN, 0)))


def _normalize_places(places: DataFrame) -> DataFrame:
    """Extract `zipcode` and add `known_text`, the normalized text minus zipcode and house number."""
    text = col("matched_text")
    code = _extract_code()
    strip_pattern = rf"(?i:\bcep\W*)?{CODE_PATTERN}|\b{NULL_TOKEN}\b|,\s*[0-9]{{1,5}}(?=\s*(?:,|-\s|$))"
    normalized_text = spell_out(regexp_replace(text, strip_pattern, " "))
    return repartition_for_parallelism(places, "matched_text").withColumns(
        {"zipcode": code, "known_text": normalized_text}
    )


def _with_match_kind(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Add `similarity` and `match_kind` by comparing each place with the record for its zipcode."""
    record_text = trim(concat_ws(" ", "street", "city"))
    place_text = col("known_text")

    def extract_numbers(text: Column) -> Column:
        return regexp_extract_all(text, lit("[0-9]+"), 0)

    def is_fuzzy_match(left: Column, right: Column) -> Column:
        is_similar = edit_similarity(left, right) >= min_similarity
        return (
            is_similar | (levenshtein(left, right, 1) >= 0) | _is_anagram(left, right)
        )

    word_matches = zip_with(
        split(record_text, " "), split(place_text, " "), is_fuzzy_match
    )
    is_misspelt = forall(word_matches, lambda is_match: is_match) | (
        levenshtein(record_text, place_text, 2) >= 0
    )
    is_complete = (col("street") != "") & (col("city") != "")
    is_partial = _is_word_subset(place_text, record_text) | (
        is_complete & _is_word_subset(record_text, place_text)
    )
    match_kind = (
        when(col("query_text") == col("matched_text"), "exact")
        .when(
            isnull("query_text")
            | (extract_numbers(record_text) != extract_numbers(place_text)),
            None,
        )
        .when(record_text == place_text, "normalized")
        .when(is_misspelt, "misspelt")
        .when(is_partial, "partial")
    )
    similarity = when(record_text == place_text, 1.0).otherwise(
        edit_similarity(record_text, place_text)
    )
    return pairs.withColumns({"similarity": similarity, "match_kind": match_kind})


def _match_by_street(records: DataFrame, places: DataFrame) -> DataFrame:
    """Join records to the best place per sector on their street; `away` is the sector distance."""
    candidates = places.select(
        *STREET_KEYS,
        _sector_number().alias("sector"),
        "match_kind",
        "similarity",
        *_PLACE_COLUMNS,
    )
    best_per_sector = first_per_key(
        candidates,
        [*STREET_KEYS, "sector"],
        [_match_priority(), -candidates.similarity, *_MATCH_ORDER],
    )
    joined = LookupTable(best_per_sector, *STREET_KEYS).attach_to(records, "inner")
    return joined.withColumn("away", F.abs(_sector_number() - col("sector")))


def _sector_number() -> Column:
    return get_sector(col("zipcode")).try_cast("int")


def _match_priority() -> Column:
    return array_position(lit(list(MATCH_KINDS)), col("match_kind"))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the highest-confidence match per zipcode.

    "same_street" matches are ranked by sector distance first, and other kinds by similarity.
    """
    matches = matches.select(
        "zipcode", "match_kind", "similarity", *_PLACE_COLUMNS, "away"
    )
    same_street_distance = when(col("match_kind") == "same_street", col("away"))
    order_by = [
        _match_priority(),
        same_street_distance,
        -col("similarity"),
        isnull("away"),
        "away",
        *_MATCH_ORDER,
    ]
    best_matches = first_per_key(matches, ["zipcode"], order_by).drop("away")
    is_unambiguous = col("match_kind") != "ambiguous"
    return best_matches.withColumns(
        {name: when(is_unambiguous, col(name)) for name in COORDINATE_FIELDS}
    )


def _is_anagram(left: Column, right: Column) -> Column:
    return sort_array(split(left, "")) == sort_array(split(right, ""))


def _is_word_subset(partial_text: Column, full_text: Column) -> Column:
    """Check that every word of `partial_text`, except the street type, appears in `full_text`."""
    words = array_remove(split(without_street_type(partial_text), " "), "")
    return size(array_except(words, split(full_text, " "))) == 0
