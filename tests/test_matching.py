"""Tests for text matching and redirect resolution. The misspelt addresses are synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    substring,
    upper,
)

from cepmill import Lookups, schemas
from cepmill.dataset import DataSet
from cepmill.functions.coordinates import distance_km, has_valid_coordinates
from cepmill.functions.text import fold
from cepmill.geo.geocoding import match_free_text
from cepmill.geo.queries import geocode_free_text
from cepmill.logs.redirects import resolve_redirect_chains
from cepmill.repair import similarity
from cepmill.skew.joins import LookupTable
from cepmill.skew.limits import MAX_BROADCAST_BYTES
from cepmill.skew.thinning import bloom_prefilter
from tests.support import fetch_sql_rows, make_df, session_settings, values


def assert_matches_brute_force(spark, input_texts, reference_texts) -> None:
    input_df = make_df(spark, "city int, typed_text string", input_texts).distinct()
    reference_df = make_df(
        spark, "city int, known_text string", reference_texts
    ).distinct()
    edit_distance = levenshtein("typed_text", "known_text")
    all_pairs_df = input_df.join(reference_df, "city").withColumn(
        "edits", edit_distance
    )
    matches_df = similarity.fuzzy_join(input_df, reference_df, ["city"])
    assert values(matches_df, *all_pairs_df.columns) == values(
        all_pairs_df.filter("edits <= 2"), "*"
    )


def add_typos(rng, text: str, alphabet: str, edit_count: int) -> str:
    for _ in range(edit_count):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_fuzzy_join_returns_exactly_the_pairs_within_two_edits(spark):
    rng, alphabet = random.Random(0), "ab📦"
    reference_texts = [
        "".join(rng.choices(alphabet, k=n)) for n in [*range(25), 250] for _ in range(8)
    ]
    input_texts = [
        add_typos(rng, text, alphabet, edit_count)
        for text in reference_texts
        for edit_count in (1, 2, 2, 3)
    ]
    assert_matches_brute_force(
        spark,
        [(rng.randrange(3), t) for t in input_texts],
        [(c, t) for t in reference_texts for c in (0, 1)],
    )


def test_oversized_buckets_are_split_without_losing_pairs(spark, monkeypatch):
    rng, alphabet = random.Random(0), "0123456789"
    reference_texts = [
        f"rua projetada numero {rng.randrange(10**5)}" for _ in range(1500)
    ]
    input_texts = [
        text[:20] + add_typos(rng, text[20:], alphabet, 2)
        for text in reference_texts[:400]
    ]
    input_texts += [
        add_typos(rng, text, alphabet, 2) for text in reference_texts[400:900]
    ]
    calls = []
    original_pair_up = similarity._pair_up
    monkeypatch.setattr(
        similarity, "_pair_up", lambda *args: calls.append(1) or original_pair_up(*args)
    )
    monkeypatch.setattr(similarity, "_TILE", 10)
    assert_matches_brute_force(
        spark, [(1, t) for t in input_texts], [(1, t) for t in reference_texts]
    )
    assert len(calls) > 1


def test_fuzzy_join_skips_signatures_for_typical_city(spark, monkeypatch):
    rng = random.Random(0)
    alphabet = "abcdefghilmnoprstuvz 09-ß"
    reference_texts = [
        "rua " + "".join(rng.choices(alphabet, k=5 + n % 20)) for n in range(2500)
    ]
    input_texts = [
        add_typos(rng, text, alphabet, n % 4)
        for n, text in enumerate(reference_texts[:200])
    ]
    monkeypatch.setattr(
        similarity, "_signatures", lambda *_: pytest.fail("the city was split")
    )
    assert_matches_brute_force(
        spark, [(1, t) for t in input_texts], [(1, t) for t in reference_texts]
    )


def test_null_texts_and_join_keys_never_match_and_empty_texts_match_short_ones(spark):
    texts = [(1, None), (None, "ab"), (1, ""), (1, "ab"), (1, "cd"), (1, "abc")]
    assert_matches_brute_force(spark, texts, texts)


def test_free_text_matching_selects_highest_confidence_match_kind(spark):
    # Each case: directory record (code|street|city|state), gazetteer text, expected match kind.
    cases = [
        (
            "01000001|Rua Doutor Zeca|Tibergo|SP",
            "01000001 Rua Doutor Zeca Tibergo",
            "exact",
        ),
        (
            "02000001|Rua Doutor Zeca|Tibergo|SP",
            "R. Dr. ZECA, Tibergo CEP 02000-001",
            "normalized",
        ),
        (
            "03000001|Rua Doutor Zeca|Tibergo|SP",
            "03000001 Rua Doutro Zeka Tibegro",
            "misspelt",
        ),
        (
            "03001002|Rua Doutor Zeca|Tibergo|SP",
            "03000001 Rua Doutro Zeka Tibegro",
            "same_street",
        ),
        ("04000001|Rua Doutor Zeca|Tibergo|SP", "04000001 Zeca", "partial"),
        (
            "05000001|Rua Doutor Juca|Tibergo|SP",
            "05000001 Avenida Outra Babandra",
            None,
        ),
        (
            "06000001|Rua Haddock Lobo|São Paulo|SP",
            "06001001 Rua Haddock Lobo Sao Paulo",
            "label",
        ),
        ("06000002|Rua Augusta|São Paulo|SP", "Rua Augusta, Sao Paulo, SP", "label"),
        (
            "06000003|Av. Brigadeiro Faria Lima|São Paulo|SP",
            "Av. Faria Lima, Sao Paulo",
            "label",
        ),
        (
            "06000004|Rua Bela Cintra|São Paulo|SP",
            "Sao Paulo, Rua Bela Cintra",
            "label",
        ),
        (
            "06000005|Oscar Freire|São Paulo|SP",
            "Rua Oscar Freire, Sao Paulo, 05000-001",
            "label",
        ),
        (
            "06000006|Rua Augusta Lima|São Paulo|SP",
            "Travessa Augusta Lima, Sao Paulo",
            None,
        ),
        (
            "06000007|Rua Vale do Sol|São Paulo|SP",
            "R. V. Sol, 12 - Centro, Sao Paulo/SP",
            "label",
        ),
        (
            "06000008|Rua Pedra Branca|São Paulo|SP",
            "Pdra Brnaca, Sao Palo, Brasil",
            "label",
        ),
        ("06000009|Rua Longe|São Paulo|SP", "Rua Longe, Sao Paulo, RS", None),
        ("74000001|Rua 12|Goiânia|GO", "74000001 Rua 17 Goiania", None),
        ("74000002|Rua 47|Goiânia|GO", "Rua 47 Goiania", "label"),
        ("64900001|Rua Sete|Bom Jesus|PI", "Rua Sete Bom Jesus", "ambiguous"),
        ("95290001|Rua Sete|Bom Jesus|RS", "Rua Sete Bom Jesus", "ambiguous"),
        ("64900002|Rua Oito|Bom Jesus|PI", "Rua Oito, Bom Jesus (PI)", "label"),
        ("95290002|Rua Oito|Bom Jesus|RS", "Rua Oito, Bom Jesus, 95291-000", "label"),
        ("95290003|Rua Bom Jesus|Bom Jesus|RS", "Bom Jesus, RS", None),
        ("08000002|||", "", None),
    ]
    records = [record.split("|") for record, _, _ in cases]
    directory = [
        (code, street, None, "Centro", *city_and_state)
        for code, street, *city_and_state in records
    ]
    longitudes = {text: float(n) for n, (_, text, _) in enumerate(cases)}
    gazetteer = [
        (text, rank, -rank, longitude)
        for text, longitude in longitudes.items()
        for rank in (3, 2, 2)
    ]
    lookups = Lookups(
        make_df(spark, schemas.POSTAL_DIRECTORY_SCHEMA, directory * 2),
        make_df(spark, schemas.GAZETTEER_SCHEMA, gazetteer),
    )
    unresolved_kinds = (None, "ambiguous")
    expected = [
        (
            record[:8],
            kind,
            *((None, None) if kind in unresolved_kinds else (-2, longitudes[text])),
        )
        for record, text, kind in cases
    ]
    actual = values(
        match_free_text(lookups), "zipcode", "match_kind", "latitude", "longitude"
    )
    assert actual == sorted(expected)


def test_labels_do_not_fan_out_when_streets_are_named_after_cities(spark, monkeypatch):
    cities = [
        "".join(parts)
        for parts in itertools.product(["ba", "co", "mi", "zu"], repeat=3)
    ]
    streets = [f"Rua {cities[n - 1]} {cities[n - 7]}" for n in range(len(cities))]
    directory = [
        (f"{10_000 + n}000", street, None, "Centro", city, "SP")
        for n, (street, city) in enumerate(zip(streets, cities))
    ]
    labels = [f"{street}, {city}" for street, city in zip(streets, cities)]
    lookups = Lookups(
        make_df(spark, schemas.POSTAL_DIRECTORY_SCHEMA, directory),
        make_df(
            spark,
            schemas.GAZETTEER_SCHEMA,
            [(label, 1, -23.0, -46.0) for label in labels],
        ),
    )
    join_inputs = []
    original_attach_to = LookupTable.attach_to

    def attach_to_spy(table, df, *args, **kwargs):
        join_inputs.append(df)
        return original_attach_to(table, df, *args, **kwargs)

    monkeypatch.setattr(LookupTable, "attach_to", attach_to_spy)
    actual = values(match_free_text(lookups), "zipcode", "matched_text")
    assert actual == [(record[0], label) for record, label in zip(directory, labels)]
    (probe_df,) = (df for df in join_inputs if "name_word" in df.columns)
    assert probe_df.count() <= 3 * len(labels)
    assert not any(dtype.startswith("array") for _, dtype in probe_df.dtypes)


@pytest.mark.parametrize("broadcast_bytes", ["0", "100", "1000000"])
def test_bloom_prefilter_has_no_false_negatives_at_any_filter_size(
    spark, broadcast_bytes
):
    probe_df = make_df(
        spark, "city string, street string", [(str(n % 7), str(n)) for n in range(2000)]
    )
    build_df = probe_df.filter("street LIKE '%3'")
    with session_settings(spark, {MAX_BROADCAST_BYTES: broadcast_bytes}):
        filtered_df = bloom_prefilter(
            probe_df, build_df.unionByName(build_df), 400, probe_df.columns
        )
        assert values(filtered_df.filter("street LIKE '%3'"), "*") == values(
            build_df, "*"
        )


def test_precision_and_recall_on_texts_without_postal_codes(spark, data_dir):
    lookups = DataSet(spark, data_dir).lookups()
    stripped_df = lookups.gazetteer.withColumn(
        "query_text", substring("query_text", 10, 1000)
    )
    matches_df = match_free_text(Lookups(lookups.directory, stripped_df)).filter(
        "latitude IS NOT NULL"
    )
    predicted = dict(
        values(
            matches_df.withColumn("text", fold(matches_df.matched_text)),
            "zipcode",
            "text",
        )
    )
    complete_records_df = lookups.directory.filter(
        "street NOT IN ('', 'None') AND city NOT IN ('', 'None')"
    )
    directory_texts_df = complete_records_df.withColumn(
        "text", fold(concat_ws(" ", "street", "city"))
    )
    gazetteer_texts = set(
        values(stripped_df.select(fold(col("query_text")).alias("text")), "text")
    )
    ground_truth = {
        code: text
        for code, text in values(directory_texts_df, "zipcode", "text")
        if text in gazetteer_texts
    }
    true_positives = len(predicted.items() & ground_truth.items())
    assert true_positives >= 0.97 * len(predicted) and true_positives >= 0.97 * len(
        ground_truth
    )


def test_label_matches_are_near_directory_coordinates(spark, data_dir):
    directory_df = DataSet(spark, data_dir)["postal_directory"]
    coordinate_columns = [
        col(name).try_cast("double").alias(f"own_{name}")
        for name in schemas.COORDINATE_FIELDS
    ]
    valid_coordinates_df = directory_df.select("zipcode", *coordinate_columns).filter(
        has_valid_coordinates("own_latitude", "own_longitude")
    )
    label_matches_df = geocode_free_text(spark, data_dir).filter("match_kind = 'label'")
    error_km = distance_km(schemas.COORDINATE_FIELDS, ("own_latitude", "own_longitude"))
    distances = values(
        label_matches_df.join(valid_coordinates_df, "zipcode").withColumn(
            "km", error_km
        ),
        "km",
    )
    assert len(distances) > 0.1 * valid_coordinates_df.count()
    assert sum(distance < 15 for distance in distances) >= 0.97 * len(distances)


def test_free_text_matching_tolerates_corrupted_gazetteer_text(spark, data_dir):
    lookups = DataSet(spark, data_dir).lookups()
    abbreviated_text = regexp_replace(upper("query_text"), "AVENIDA", "Av.")
    corrupted_df = lookups.gazetteer.withColumn(
        "query_text", overlay(abbreviated_text, lit("x"), 20)
    )
    predicted = dict(
        values(
            match_free_text(Lookups(lookups.directory, corrupted_df)),
            "zipcode",
            "latitude",
        )
    )
    ground_truth = fetch_sql_rows(
        "SELECT zipcode, h.latitude FROM directory_queries JOIN best_hits h USING (query_text)",
        data_dir,
    )
    assert sum(
        predicted[code] == latitude for code, latitude in ground_truth
    ) >= 0.97 * len(ground_truth)


@pytest.mark.parametrize("chain_length", [0, 300])
def test_redirect_resolution_finds_final_codes_and_detects_cycles(spark, chain_length):
    rng = random.Random(0)
    redirects = {f"chain{n}": f"chain{n + 1}" for n in range(chain_length)}
    for n in range(chain_length // 3):
        redirects[f"web{n}"] = f"web{(n + rng.randrange(1, 99)) % 104}"
    redirects |= {"a": "b", "b": "a", "tail": "a"}

    def follow_redirects(code: str) -> tuple:
        for hops in range(len(redirects) + 1):
            if code not in redirects:
                return code, hops, False
            code = redirects[code]
        return None, None, True

    resolved_df = resolve_redirect_chains(
        make_df(spark, "zipcode string, next_code string", redirects.items())
    )
    assert values(resolved_df, "*") == sorted(
        (code, redirects[code], *follow_redirects(code)) for code in redirects
    )
