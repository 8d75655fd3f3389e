import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql.functions import col

from cepmill.llm.warc import (
    normalize_archives,
    build_page_inventory,
    read_index,
    read_records,
)
from cepmill.llm.warc_export import write_archives
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_dirty_df
from tests.support import BASE_TIME, values

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("least_bytes", [0, 2])
def test_round_trip_preserves_pages(spark, tmp_path, tight_limits, least_bytes):
    # Synthetic URLs, including a header injection attempt.
    urls = [
        None,
        "",
        "https://example.org/a b",
        "https://example.org/\r\nContent-Length: 1",
    ]
    large_html = random.Random(1).randbytes(2**21).hex()
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", large_html] * 2 + [
        "<p>hot</p>"
    ] * 20
    rows = [
        {"page_id": n, "url": urls[n % 4], "html": html} for n, html in enumerate(htmls)
    ]
    raw_dir = str(tmp_path / "raw files")
    seekable_dir = str(tmp_path / "seekable files")
    write_archives(
        make_dirty_df(spark, PAGES_SCHEMA, rows), raw_dir, BASE_TIME, least_bytes
    )
    report = normalize_archives(spark, raw_dir, seekable_dir)
    assert sum(values(report, "records")) == len(rows) and set(
        values(report, "problem")
    ) == {None}

    actual = collect_sorted_by_id(
        build_page_inventory(
            read_records(read_index(spark, seekable_dir), seekable_dir)
        )
    )
    payloads = [(html or "").encode() for html in htmls]
    for n, (row, payload) in enumerate(zip(actual, payloads, strict=True)):
        original_id = payloads.index(payload) if len(payload) >= least_bytes else n
        type_and_ref = (
            ("response", None) if original_id == n else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(row.values()) == (n, len(payload), digest, *type_and_ref)


def test_normalize_writes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    blocks = [b"", b"\r\n\r\n", random.Random(2).randbytes(3 * 2**20), b"last"]
    records = [make_warc_record(n, block) for n, block in enumerate(blocks)]
    valid_archive = gzip.compress(b"".join(records), 1)
    # All but the first three files are intentionally corrupt.
    files = {
        "a/same.warc.gz": (valid_archive, 4, False),
        "b/same.warc.gz": (b"".join(map(gzip.compress, records[:2])), 2, False),
        "empty.warc.gz": (gzip.compress(b""), 0, False),
        "cut.warc.gz": (valid_archive[: 2**20], 2, True),
        "short.warc.gz": (gzip.compress(records[0] + records[3][:-6]), 1, True),
        "headless.warc.gz": (gzip.compress(records[0] + records[0][:30]), 1, True),
        "plain.warc.gz": (b"no gzip", 0, True),
        "other.gz": (gzip.compress(b"no archive"), 0, True),
    }
    source, target = tmp_path / "in", tmp_path / "out"
    for name, (content, _, _) in files.items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(content)

    rows = normalize_archives(spark, str(source), str(target)).collect()
    report = {row.source: row for row in rows}
    actual = {name: (row.records, bool(row.problem)) for name, row in report.items()}
    assert actual == {name: file[1:] for name, file in files.items()}

    name = report["a/same.warc.gz"].archive
    index = read_index(spark, str(target)).filter(col("archive") == name)
    archive = (target / name).read_bytes()
    members = [
        archive[offset : offset + length]
        for offset, length in values(index, "offset", "length")
    ]
    assert (
        list(map(gzip.decompress, members)) == records and b"".join(members) == archive
    )
    filtered_index = index.filter(col("record_id").isin("<urn:test:1>", "<urn:test:3>"))
    assert values(read_records(filtered_index, str(target)), "payload") == [
        blocks[1],
        blocks[3],
    ]
    with pytest.raises(FileExistsError):
        normalize_archives(spark, str(source), str(target))
