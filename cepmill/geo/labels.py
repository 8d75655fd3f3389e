"""Which street of the directory a free-text label, such as "Av. B. Faria Lima, Sao Paulo", names.

Labels and streets meet by an equi-join on a word of the city and a word of the street's name, so a
label is compared only with the streets that share both. It fits a street if it has the whole city,
at least half of the name with all of its numbers, and otherwise only the kind of street, a
district, the state or the country. The order of the words doesn't matter, and a code only ranks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    exists,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    length,
    lit,
    overlay,
    replace,
    sequence,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from cepmill.functions.evaluation import evaluate_once
from cepmill.functions.streets import (
    STREET_TYPES,
    significant_words,
    without_street_type,
)
from cepmill.functions.text import edit_similarity
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable
from cepmill.skew.limits import repartition_for_parallelism
from cepmill.skew.thinning import bloom_prefilter

STREET_KEYS = ("street", "city", "state")

_WORD_JOIN_KEYS = ("city_word", "name_word")
_COUNTRY_NAMES = ["brasil", "brazil"]
# Zipcodes that share their first two digits belong to the same region.
_CODES_PER_REGION = 10**6
_CODES_PER_SECTOR = 10**3
_MAX_WORD_LENGTH = 30


def match_labels_to_streets(
    labels: DataFrame, records: DataFrame, min_similarity: float
) -> DataFrame:
    """Add the best match's `STREET_KEYS` to each label (matched_text, known_text, zipcode).

    `records` must have `zipcode` and normalized `district` and `STREET_KEYS` columns. An
    out-of-vocabulary word can match a directory word that is one typo away or has at least
    `min_similarity` to it. A label that matches several streets equally well yields one row per
    street, flagged `is_ambiguous`.
    """
    streets = materialize(_prepare_streets(records))
    keyed_streets = streets.withColumn(
        "name_word", explode(array_distinct(_name_words()))
    )
    street_index = LookupTable(keyed_streets, *_WORD_JOIN_KEYS)
    cities = LookupTable(streets.select("city_word").distinct(), "city_word")

    candidate_words = evaluate_once(
        array_distinct(flatten(_words_with_candidates().readings))
    )
    expanded_labels = _with_spelling_candidates(labels, streets).withColumn(
        "readings", candidate_words
    )
    city_matches = cities.attach_to(
        expanded_labels.withColumn("city_word", explode("readings")), "left_semi"
    )
    probes = city_matches.withColumn("name_word", explode("readings")).drop("readings")
    # Prefilter because spurious (city word, name word) pairs grow with the number of cities.
    probes = materialize(
        bloom_prefilter(
            probes, street_index.rows, street_index.row_count, _WORD_JOIN_KEYS
        )
    )
    pairs = street_index.attach_to(probes, "inner").withColumn(
        "words", evaluate_once(_words_with_candidates())
    )
    matches = _filter_matching_pairs(pairs, min_similarity)

    code = col("zipcode").cast("int")
    code_distance = greatest(
        col("first_code") - code, code - col("last_code"), code * 0
    )
    label_window = Window.partitionBy("matched_text")
    rank = F.rank().over(
        label_window.orderBy(
            desc("similarity"), floor(code_distance / _CODES_PER_SECTOR)
        )
    )
    # Identify streets by zipcode region, which stays correct even if the recorded state is wrong.
    street_key = struct("street", "city", floor(col("first_code") / _CODES_PER_REGION))
    return (
        matches.withColumn("rank", rank)
        .filter(col("rank") == 1)
        .withColumn(
            "is_ambiguous",
            F.min(street_key).over(label_window)
            != F.max(street_key).over(label_window),
        )
        .select(*labels.columns, *STREET_KEYS, "similarity", "is_ambiguous")
    )


def _prepare_streets(records: DataFrame) -> DataFrame:
    code = col("zipcode").try_cast("int")
    streets = records.groupBy(*STREET_KEYS).agg(
        F.min(code).alias("first_code"),
        F.max(code).alias("last_code"),
        array_join(sort_array(collect_set("district")), " ").alias("districts"),
    )
    city_words = significant_words(col("city"))
    longest = array_max(
        transform(city_words, lambda w: struct(length(w), w.alias("word")))
    )
    return streets.withColumn("city_word", longest.word)


def _name_words() -> Column:
    return significant_words(without_street_type(col("street")))


def _normalized_initial(word: Column) -> Column:
    """Return a word's initial as it appears in normalized text, where "R." is expanded to "rua"."""
    return replace(substring(word, 1, 1), lit("r"), lit(STREET_TYPES["r"]))


def _with_spelling_candidates(labels: DataFrame, streets: DataFrame) -> DataFrame:
    """Add `guesses`, the spelling candidates per out-of-vocabulary word, e.g. "pdra:pedra,xyz:"."""
    texts = concat_ws(
        " ", *STREET_KEYS, "districts", lit([*_COUNTRY_NAMES, *STREET_TYPES.values()])
    )
    vocabulary_word = explode(significant_words(texts)).alias("word")
    vocabulary = materialize(streets.select(vocabulary_word).distinct())
    label_word = explode(significant_words(col("known_text"))).alias("written")
    unknown_words = (
        labels.select(label_word)
        .distinct()
        .join(vocabulary, expr("written = word"), "left_anti")
    )
    candidates = (
        unknown_words.withColumn("key", _explode_deletion_variants(col("written")))
        .join(
            vocabulary.withColumn("key", _explode_deletion_variants(col("word"))),
            "key",
            "left",
        )
        .groupBy("written")
        .agg(array_join(collect_set("word"), " ").alias("guesses"))
    )
    entries = collect_set(concat("written", lit(":"), "guesses"))
    return (
        LookupTable(candidates, "written")
        .attach_to(
            repartition_for_parallelism(labels, "matched_text").select("*", label_word)
        )
        .groupBy(*labels.columns)
        .agg(array_join(sort_array(entries), ",").alias("guesses"))
    )


def _words_with_candidates() -> Column:
    """Return a struct per label word, with its `written` form and candidate vocabulary words.

    The structs are several times larger than the text and its `guesses`, so they are never shuffled.
    """

    def to_word_struct(word: Column) -> Column:
        candidates = try_element_at(str_to_map("guesses"), word)
        return struct(
            word.alias("written"),
            candidates.isNull().alias("is_known"),
            split(coalesce(candidates, word), " ").alias("readings"),
        )

    return transform(significant_words(col("known_text")), to_word_struct)


def _explode_deletion_variants(word: Column) -> Column:
    """Explode a word into itself and its one-letter deletions. Words a typo apart share a variant."""
    positions = sequence(lit(1), length(word))
    deletions = transform(
        positions, lambda position: overlay(word, lit(""), position, 1)
    )
    is_correctable = word.rlike(rf"^\p{{L}}{{3,{_MAX_WORD_LENGTH}}}$")
    variants = when(is_correctable, array_append(deletions, word)).otherwise(
        array(word)
    )
    return explode(array_distinct(variants))


def _filter_matching_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Remove the street's words from the label in stages, keeping matches with no words left over."""

    def is_match(word: Column, target: Column) -> Column:
        is_correctable = ~word.is_known & ~concat(word.written, target).rlike("[0-9]")
        is_similar = is_correctable & (
            edit_similarity(word.written, target) >= min_similarity
        )
        return (
            (word.written == target)
            | array_contains(word.readings, target)
            | is_similar
        )

    def remove_first_match(words: Column, target: Column) -> Column:
        match_position = array_position(
            transform(words, lambda word: is_match(word, target)), True
        )
        return transform(
            array(match_position),
            lambda pos: F.filter(words, lambda _, i: i + 1 != pos),
        )[0]

    def remove_matches(
        df: DataFrame, output_col: str, input_col: str, targets: Column
    ) -> DataFrame:
        df = df.withColumn(
            output_col, evaluate_once(aggregate(targets, input_col, remove_first_match))
        )
        return df.withColumn(f"{output_col}_count", size(input_col) - size(output_col))

    city_words = significant_words(col("city"))
    name_words = col("name")
    pairs = remove_matches(pairs, "in_city", "words", city_words).filter(
        col("in_city_count") == size(city_words)
    )
    pairs = remove_matches(
        pairs.withColumn("name", _name_words()), "named", "in_city", name_words
    )
    missing_words = F.filter(
        name_words,
        lambda target: ~exists("in_city", lambda word: is_match(word, target)),
    )
    pairs = pairs.withColumn("missing", evaluate_once(missing_words))
    pairs = remove_matches(
        pairs, "initials", "named", transform("missing", _normalized_initial)
    )
    first_word = substring_index("street", " ", 1)
    street_types = sorted(set(STREET_TYPES.values()))
    allowed_types = when(first_word.isin(street_types), first_word).otherwise(
        " ".join(street_types)
    )
    optional_words = significant_words(
        concat_ws(" ", allowed_types, "districts", "state", lit(_COUNTRY_NAMES))
    )
    pairs = remove_matches(pairs, "rest", "initials", optional_words)

    name_coverage = (col("named_count") + col("initials_count") / 2) / size(name_words)
    typo_count = size(
        F.filter("words", lambda word: ~word.is_known & (length(word.written) > 1))
    )
    has_all_numbers = ~exists("missing", lambda word: word.rlike("[0-9]"))
    is_street_match = (size("rest") == 0) & (name_coverage >= 0.5) & has_all_numbers
    return pairs.filter(is_street_match).withColumn(
        "similarity", name_coverage * (1 - typo_count / length("known_text"))
    )
