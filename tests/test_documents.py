"""Tests for request and response parsing. The malformed JSON documents are synthetic."""

import json
import random

from pyspark.sql.functions import col, count, max_by

from cepmill import schemas
from cepmill.operators.documents import with_json_object
from cepmill.operators.requests import explode_listed_codes, parse_requests
from cepmill.operators.responses import parse_responses
from cepmill.plans.routing import write_routed_requests
from tests.support import make_single_column_df, make_df, make_requests_df, values

SPEC = {"campo_cep": "cep", "projeto": "p", "dataset": "d", "nome_tabela": "t"}


def strict_loads(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None


def test_parsing_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(0)
    valid_json = '{"a": -1.50e3, "x": [1, {"y": null}, "\\u00e9\\""], "b": {"c": "1.5,"}, "z": 0}'

    def mutate_json() -> str:
        text = valid_json
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *"{}[]\",:.-0e\\ \n'", "NaN"])
            text = text[:position] + insertion + text[position + rng.randrange(3) :]
        return text

    bodies = make_single_column_df(
        spark, "body string", *{mutate_json() for _ in range(6000)}
    )
    parsed = with_json_object(
        bodies, "found", col("body"), "a string, b struct<c string>"
    )
    for body, actual in parsed.collect():
        expected = strict_loads(body)
        assert (actual is not None) == isinstance(expected, dict), body
        if actual is not None and not isinstance(expected.get("a"), (list, dict)):
            assert actual.a == expected.get("a"), body


def test_parse_requests_assigns_routes(spark):
    cases = [
        ({"tabela_bq": SPEC}, "table"),
        ({"tabela_bq": SPEC, "ceps": "not a list"}, "table"),
        ({"ceps": []}, "list"),
        ({"ceps": ["tabela_bq"], "x": {"tabela_bq": 1}}, "list"),
        ({"tabela_bq": None, "ceps": ["1"]}, "rejected"),
        ('{"tabela_b\\u0071": null, "ceps": []}', "rejected"),
        ({"tabela_bq": SPEC | {"dataset": None}}, "rejected"),
        ({"ceps": '["1"]'}, "rejected"),
        ({"Ceps": []}, "rejected"),
        ('{"ceps": [1,]}', "rejected"),
        ('{"ceps": []} and more', "rejected"),
        ('{"ceps":["1"]}],"closed":true} junk', "rejected"),
        ('{}],"documents":[{},{"ceps":["1"]}', "rejected"),
    ]
    routed = parse_requests(make_requests_df(spark, *(body for body, _ in cases)))
    assert [route for _, route in values(routed, "received_at", "route")] == [
        r for _, r in cases
    ]


def test_list_elements_preserve_raw_formatting(spark):
    body = '{"ceps": [" 1-\\u00e9", 22251183.0, 1e3, -0, 7, null, true, [1.5, "a"], {"k": 2.5}]}'
    elements = values(
        explode_listed_codes(make_requests_df(spark, body)), "pos", "raw_code"
    )
    expected = [
        " 1-é",
        "22251183.0",
        "1e3",
        "-0",
        "7",
        None,
        "true",
        '[1.5,"a"]',
        '{"k":2.5}',
    ]
    assert elements == list(enumerate(expected))


def test_very_long_list_is_not_truncated(spark):
    requests = make_requests_df(spark, {"ceps": ["01310100", 5] * 50_000 + [2.5]})
    summary = explode_listed_codes(requests).agg(count("*"), max_by("raw_code", "pos"))
    assert tuple(summary.first()) == (100_001, "2.5")


def test_output_is_partitioned_by_route_and_preserves_rejected_bodies(spark, tmp_path):
    requests = make_requests_df(
        spark, {"tabela_bq": SPEC}, {"ceps": [1]}, "{broken", {"tabela_bq": {}}
    )
    write_routed_requests(requests, str(tmp_path / "routed"))

    def read_partition(route: str):
        return spark.read.parquet(str(tmp_path / "routed" / f"route={route}"))

    assert values(read_partition("table"), "table_origin", "code_column") == [
        ("p.d.t", "cep")
    ]
    assert values(explode_listed_codes(read_partition("list")), "raw_code") == ["1"]
    reasons = dict(values(read_partition("rejected"), "body", "reason"))
    assert (
        "well-formed" in reasons["{broken"] and "lacks" in reasons['{"tabela_bq": {}}']
    )


def test_valid_response_requires_status_200_and_well_formed_json_object(spark):
    cases = [
        (
            200,
            '{"cep": "1", "cidade": "no object", "latitude": -23.50}',
            ("found", "-23.50"),
        ),
        (200, '{"cep": null, "latitude": "1"}', ("not_found", None)),
        (200, "{}", ("not_found", None)),
        (500, "{}", ("error", None)),
        (None, '{"cep": "1"}', ("error", None)),
        (200, "[]", ("error", None)),
        (200, '{"cep":"01310100"}],"x":[1', ("error", None)),
        (200, '{}],"closed":true}garbage', ("error", None)),
        (200, '{},{"_mark":"guessed"}]}', ("error", None)),
        (200, '{"_mark": [], "cep": "1"}', ("found", None)),
        (200, None, ("error", None)),
    ]
    rows = [(n, 1, "1", status, body) for n, (status, body, _) in enumerate(cases)]
    parsed = parse_responses(make_df(spark, schemas.DIRECTORY_RESPONSES_SCHEMA, rows))
    expected = [(n, *outcome) for n, (_, _, outcome) in enumerate(cases)]
    assert values(parsed, "response_id", "status", "latitude") == expected
