import json
import shutil
import sys
from types import SimpleNamespace

import pytest

from cepmill import schemas
from cepmill.cli import main
from tests.support import make_single_column_df, fetch_sql_rows, make_df, values


@pytest.fixture
def small_dir(tables_root) -> str:
    return str(tables_root / "sf0.001")


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Return a CLI runner that expands $DATA, $TMP, $DIM and $ALL to test paths and options."""
    placeholders = {
        "$ALL": "$DIM --directory $DATA/postal_directory.parquet"
        " --gazetteer $DATA/gazetteer.parquet",
        "$DIM": "--dimension $TMP/dimension",
        "$DATA": small_dir,
        "$TMP": str(tmp_path),
    }

    def run_command(command: str) -> dict:
        for placeholder, replacement in placeholders.items():
            command = command.replace(placeholder, replacement)
        main(command.split())
        return json.loads(capsys.readouterr().out)

    return run_command


def test_dimension_lifecycle(spark, run, small_dir):
    run(
        "adopt --addresses $DATA/addresses.parquet --invalid $DATA/invalid_codes.parquet $DIM"
    )
    refresh_command = (
        "refresh --source $DATA/deliveries.parquet --column postal_code $ALL"
    )
    assert run(f"{refresh_command} --cap 10")["total_codes"] == 10
    schedule_summary = run(
        "schedule --specs $DATA/source_specs.parquet"
        " --table deliveries $DATA/deliveries.parquet $ALL"
    )
    backlog_sql = """
        SELECT DISTINCT zipcode FROM column_codes ANTI JOIN seen_codes USING (zipcode)
        WHERE code_column IN ('postal_code', 'sender_code')
    """
    assert (
        schedule_summary["total_codes"]
        == len(fetch_sql_rows(backlog_sql, small_dir)) - 10
    )

    assert (
        run("upsert --source $DATA/accounts.parquet --column cep $ALL")["inserted"] > 0
    )
    assert run("preload $ALL")["inserted"] > 0
    assert run("upgrade --gazetteer $DATA/gazetteer.parquet $DIM")["updated"] > 0
    revalidate_summary = run("revalidate $ALL")
    row_counts = run("compact $DIM")
    assert row_counts["invalid_codes"] == revalidate_summary["still_invalid"]

    export_paths = run("export $DIM --out $TMP/export")
    assert {
        name: spark.read.parquet(path).count() for name, path in export_paths.items()
    } == row_counts
    publish_summary = run(
        "publish $DIM --cut-off 2999-01-01T00:00-03:00 --out $TMP/snapshot"
    )
    assert (
        spark.read.parquet(publish_summary["location"]).count()
        == row_counts["addresses"]
    )
    report = run(
        "query --name dimension_completeness --data $TMP/export --out $TMP/report"
    )
    assert report["rows"] > 1


def test_follow_reads_only_new_files(run, small_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{small_dir}/accounts.parquet", tmp_path / "landing")
    follow_command = (
        "follow --source $TMP/landing --column cep --checkpoint $TMP/progress $ALL"
    )
    assert run(follow_command) == {
        "source_rows": len(fetch_sql_rows("FROM accounts", small_dir))
    }
    assert run(follow_command) == {"source_rows": 0}


def test_processes_table_and_list_requests_from_file(spark, run, dimension, tmp_path):
    make_single_column_df(spark, "cep string", "11111-111").createOrReplaceTempView(
        "contacts"
    )
    spec = {"campo_cep": "cep", "projeto": "p", "dataset": "d", "nome_tabela": "t"}
    bodies = [{"tabela_bq": spec}, {"tabela_origem": "list", "ceps": [22222222]}]
    (tmp_path / "requests.json").write_text("\n".join(map(json.dumps, bodies)))
    run("requests --lines $TMP/requests.json --table p.d.t table:contacts $ALL")
    origins = values(dimension.invalid.read(), "zipcode", "table_origin")
    assert origins == [("11111111", "p.d.t"), ("22222222", "list")]


def test_fetch_loads_providers_by_name(run, monkeypatch, tmp_path):
    # Stub the directory and geocoder providers.
    stub_module = SimpleNamespace(
        directory=lambda code: (200, "{}"), geocoder=lambda text: None
    )
    monkeypatch.setitem(sys.modules, "stand_ins", stub_module)
    summary = run(
        "fetch --source $DATA/accounts.parquet --column cep --cap 3 --rate 100 $DIM"
        " --answers $TMP/answers --ask-directory stand_ins:directory"
        " --ask-geocoder stand_ins:geocoder"
    )
    assert summary["new_invalid"] == 3

    (tmp_path / "requests.json").write_text('{"ceps": ["x", "y"]}')
    summary = run(
        "requests --lines $TMP/requests.json --rate 100 $DIM --answers $TMP/answers"
        " --ask-directory stand_ins:directory --ask-geocoder stand_ins:geocoder"
    )
    assert summary["new_invalid"] == 2


def test_refresh_writes_to_catalog_tables(spark, run):
    refresh_command = (
        "refresh --source $DATA/accounts.parquet --column cep"
        " --directory $DATA/postal_directory.parquet --gazetteer $DATA/gazetteer.parquet"
        " --address-table default.named_addresses --invalid-table default.named_invalid"
    )
    first_run = run(refresh_command)
    second_run = run(refresh_command)
    assert (
        spark.table("default.named_addresses").count() == first_run["new_addresses"] > 0
    )
    assert spark.table("default.named_invalid").count() == first_run["new_invalid"] > 0
    assert second_run["total_codes"] == 0


@pytest.mark.parametrize(
    "options, message",
    [
        ("--column cep_float", "not text or integer"),
        ("--address-table default.alone", "give either --dimension, or"),
        ("--answers $TMP/answers", "give either --directory and --gazetteer, or"),
        ("--cap -1", "must not be negative"),
        ("--source $TMP/missing", "does not exist"),
        ("--gazetteer $DATA/accounts.parquet", "the gazetteer lacks"),
        ("--directory table:no_records", "would mark every code as invalid"),
    ],
)
def test_rejects_invalid_input_before_writing(spark, run, dimension, options, message):
    make_df(spark, schemas.POSTAL_DIRECTORY_SCHEMA).createOrReplaceTempView(
        "no_records"
    )
    with pytest.raises(SystemExit, match=message):
        run(
            f"refresh --source $DATA/pickup_points.parquet --column cep_number $ALL {options}"
        )
    assert not dimension.invalid.exists()
