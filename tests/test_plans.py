"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from cepmill.dataset import DataSet
from cepmill.operators.codes import find_pending
from cepmill.operators.enrich import enrich
from cepmill.operators.resolve import prepare_deliveries
from cepmill.operators.responses import get_answered_codes
from cepmill.registry import discover_queries
from cepmill.skew.limits import MAX_BROADCAST_BYTES
from tests.support import physical_plan, session_settings


@pytest.fixture
def data(spark, data_dir) -> DataSet:
    return DataSet(spark, data_dir)


def test_find_pending_prunes_columns_and_deduplicates_before_cleaning(data):
    stored_dfs = data["addresses"], data["invalid_codes"]
    plan = physical_plan(find_pending(data["deliveries"], "postal_code", *stored_dfs))
    columns_read = set(re.findall("ReadSchema: struct<(.*)>", plan))
    assert columns_read == {"postal_code:string", "zipcode:string"}
    assert "LeftAnti" in plan and plan.count("regexp_replace") == 1
    assert plan.index("regexp_replace") < plan.index("hashpartitioning(raw_code")


def test_delivery_deduplication_uses_partial_aggregation_and_one_shuffle(data):
    plan = physical_plan(
        prepare_deliveries(data["deliveries"], "channel").filter("zipcode > ''")
    )
    operators = re.findall("HashAggregate|Exchange", plan)
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]
    assert plan.count("regexp_replace") == 1


def test_small_input_prefilters_lookup_tables_with_broadcast_semi_joins(data):
    plan = physical_plan(enrich(data["addresses"].select("zipcode"), data.lookups()))
    assert len(re.findall("BroadcastHashJoin .* LeftSemi", plan)) == 2


def test_response_is_parsed_once_with_pruned_schema(data):
    plan = physical_plan(get_answered_codes(data["directory_responses"]))
    assert plan.count("StructField(cep,") == 1 and "logradouro" not in plan


@pytest.mark.parametrize("name", ["top_invalid_codes", "address_review_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, name):
    plan = physical_plan(discover_queries()[name](spark, data_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch):
    """Return a function that runs a query and captures its checkpoint, write and result plans."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def with_plan_capture(method):
        return lambda df: plans.append(physical_plan(df)) or method(df)

    def capture_plans(name: str) -> str:
        result_df = discover_queries()[name](spark, data_dir)
        return "\n".join([*plans, physical_plan(result_df)])

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(original_checkpoint))
    monkeypatch.setattr(df_class, "write", property(with_plan_capture(original_write)))
    return capture_plans


def find_delivery_scans(plans: str) -> list[str]:
    return re.findall(r"FileScan parquet \[([^\]]*postal_code[^\]]*)\]", plans)


def test_reverse_geocoding_uses_one_delivery_scan_and_one_grid_cell_join(
    spark, plans_of
):
    with session_settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        plans = plans_of("reverse_geocode_drops")
    assert len(find_delivery_scans(plans)) == 1
    assert "PushedFilters: [IsNotNull(drop_latitude)" in plans
    assert len(re.findall(r"SortMergeJoin \[cell_row", plans)) == 1
    assert plans.count("Exchange hashpartitioning") <= 9
    assert not re.search("CartesianProduct|NestedLoop|Python", plans)


def test_deduplication_and_address_join_share_one_salted_shuffle(
    plans_of, tight_limits
):
    plans = plans_of("enrich_deliveries")
    assert sorted(scan.count(",") for scan in find_delivery_scans(plans)) == [0, 1]
    assert len(re.findall(r"Exchange hashpartitioning\(zipcode#\d+, _salt", plans)) == 2
    assert "hashpartitioning(delivery_id" not in plans


@pytest.mark.parametrize("name", ["state_flow_distances", "recover_missing_codes"])
def test_chained_salted_joins_scan_deliveries_once(plans_of, tight_limits, name):
    assert len(find_delivery_scans(plans_of(name))) == 1
