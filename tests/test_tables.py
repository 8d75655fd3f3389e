from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, upper, when

from cepmill.scratch import materialize, get_scratch_dir
from cepmill.sources import tables
from cepmill.sources.files import read_source_files
from cepmill.sources.filesystem import HadoopFolder
from cepmill.sources.tables import (
    ConcurrentWriteError,
    ParquetTable,
    UpsertTable,
    insert_if_absent,
)
from tests.support import make_df, values

SCHEMA = "zipcode string, city string"


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "table"), SCHEMA)


def read_rows(table) -> list:
    return values(table.read(), "zipcode", "city")


def test_insert_if_absent_adds_each_new_key_once(spark, table):
    assert not table.exists() and read_rows(table) == []
    assert insert_if_absent(table, make_df(spark, SCHEMA, [("1", "old")])) == 1
    incoming_df = make_df(
        spark, SCHEMA, [("1", "new"), ("2", "b"), ("2", "a"), (None, "keyless")]
    )
    assert insert_if_absent(table, incoming_df) == 1
    assert insert_if_absent(table, incoming_df) == 0
    assert read_rows(table) == [("1", "old"), ("2", "a")]


@pytest.mark.parametrize("write", [ParquetTable.append, ParquetTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(make_df(spark, SCHEMA, [("1", "a")]))
    city = when(col("id") == 7, raise_error("lost")).otherwise("b").alias("city")
    with pytest.raises(PySparkException):
        write(
            table,
            spark.range(8).select(col("id").cast("string").alias("zipcode"), city),
        )
    assert read_rows(table) == [("1", "a")]


def test_uncommitted_files_are_ignored(spark, table, tmp_path):
    uncommitted_path = str(tmp_path / "table" / "00000001-append-0123456789ab")
    make_df(spark, SCHEMA, [("1", "lost")]).write.parquet(uncommitted_path)
    assert read_rows(table) == []
    assert insert_if_absent(table, make_df(spark, SCHEMA, [("1", "a")])) == 1
    assert read_rows(table) == [("1", "a")]
    assert table.unused_folders() == [uncommitted_path]


def test_read_raises_on_corrupt_files_or_non_table_directory(spark, table, tmp_path):
    table.append(make_df(spark, SCHEMA, [("1", "a")]))
    for file in Path(table.locations()[0]).glob("*.parquet"):
        file.write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_rows(table)
    with pytest.raises(ValueError, match="other files"):
        ParquetTable(spark, table.locations()[0], SCHEMA).read()


@pytest.mark.parametrize(
    "owner, step", [(ParquetTable, "append"), (HadoopFolder, "claim")]
)
def test_only_one_concurrent_writer_commits(
    spark, table, tmp_path, monkeypatch, owner, step
):
    other_writer = ParquetTable(spark, str(tmp_path / "table"), SCHEMA)
    original_method = getattr(owner, step)

    def inject_concurrent_write(*args):
        monkeypatch.undo()
        insert_if_absent(other_writer, make_df(spark, SCHEMA, [("1", "rival")]))
        return original_method(*args)

    monkeypatch.setattr(owner, step, inject_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        insert_if_absent(table, make_df(spark, SCHEMA, [("1", "late")]))
    assert read_rows(table) == [("1", "rival")]


def test_replace_rejects_stale_version(spark, table):
    version, stale_df = table.version(), table.read()
    table.append(make_df(spark, SCHEMA, [("1", "a")]))
    with pytest.raises(ConcurrentWriteError):
        table.replace(stale_df, version)
    assert read_rows(table) == [("1", "a")]


def test_appends_are_compacted_and_reads_prune_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, partition_by="city")
    rows = [(f"{n:02d}", "abc"[n % 3]) for n in range(12)]
    for row in rows:
        table.append(make_df(spark, SCHEMA, [row]))
    assert len(table.locations()) == 3 and read_rows(table) == rows
    pruned_df = table.read(partitions=["b", "z"])
    assert (
        values(pruned_df, "zipcode", "city") == rows[1::3]
        and len(pruned_df.inputFiles()) == 2
    )


def test_large_commit_log_requires_few_filesystem_calls(
    spark, table, tmp_path, monkeypatch
):
    # Only commit metadata is under test, so Parquet reads and writes are mocked.
    observation = SimpleNamespace(get={"rows": 1})
    monkeypatch.setattr(
        tables, "_counted", lambda df, schema: (mock.Mock(), observation)
    )
    monkeypatch.setattr(ParquetTable, "_read", mock.Mock())
    for _ in range(999):
        table.append(None)

    reopened = ParquetTable(spark, str(tmp_path / "table"), SCHEMA)
    monkeypatch.delattr(HadoopFolder, "names")
    with mock.patch.object(
        HadoopFolder, "exists", autospec=True, side_effect=HadoopFolder.exists
    ) as spy:
        assert len(reopened.locations()) == 27 and spy.call_count < 40
        spy.reset_mock()
        assert reopened.version() > 1000 and spy.call_count == 1


def test_writes_to_clone_leave_source_unchanged(spark, tmp_path):
    source_path = str(tmp_path / "source")
    clone_path = str(tmp_path / "clone")
    make_df(spark, SCHEMA, [("1", "a")]).write.parquet(source_path)
    ParquetTable.clone(spark, source_path, clone_path, SCHEMA).append(
        make_df(spark, SCHEMA, [("2", "b")])
    )

    reopened = ParquetTable(spark, clone_path, SCHEMA)
    snapshot_df = reopened.read()
    assert values(reopened.read_appended(), "zipcode") == ["2"]
    reopened.replace(snapshot_df.withColumn("city", upper("city")))
    assert read_rows(reopened) == [("1", "A"), ("2", "B")]
    assert values(snapshot_df, "city") == ["a", "b"]
    assert values(spark.read.parquet(source_path), "city") == ["a"]
    assert all(folder.startswith(clone_path) for folder in reopened.unused_folders())
    with pytest.raises(FileExistsError):
        ParquetTable.clone(spark, source_path, clone_path, SCHEMA)


def test_upsert_replaces_by_key_and_handles_replays_and_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path / "table"), SCHEMA, ["zipcode"], compact_every=2
    )
    table.upsert(make_df(spark, SCHEMA, [("1", "a"), ("1", "b"), (None, "c")]), 0)
    table.upsert(make_df(spark, SCHEMA, [("1", "d")]), 1)
    table.upsert(make_df(spark, SCHEMA, [("1", "replayed")]), 1)
    table.upsert(
        table.with_stored(make_df(spark, SCHEMA, [(None, "e")]), ["zipcode"]), 2
    )
    assert read_rows(table) == [(None, "c"), (None, "e"), ("1", "d")]


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    "file_format, text, unreadable",
    [
        ("csv", 'id,cep,street\n1,01310100,"a, ""b""\n\\ç"\nx,2,3\n3,002,\n', "x,2,3"),
        (
            "json",
            '{"id":1,"cep":"01310100","street":"a, \\"b\\"\\n\\\\ç"}\n{"cep":\n{"cep":"002"}\n',
            '{"cep":',
        ),
    ],
)
def test_read_preserves_leading_zeros_and_quarantines_malformed_lines(
    spark, tmp_path, file_format, text, unreadable
):
    (tmp_path / "in.txt").write_text(text, encoding="utf-8")
    schema = "id int, cep string, street string"
    quarantine_path = str(tmp_path / "quarantine")
    result = read_source_files(
        spark, str(tmp_path / "in.txt"), file_format, schema, quarantine_path
    )
    assert values(result.records, "cep", "street") == [
        ("002", None),
        ("01310100", 'a, "b"\n\\ç'),
    ]
    assert values(spark.read.parquet(quarantine_path), "unreadable_line") == [
        unreadable
    ]


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
