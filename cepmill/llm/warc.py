"""Make WARC archives seekable and read them through their indexes.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. The normaliser decompresses it once and writes each record as a separate gzip member, with a
sidecar index of offsets. Any task can then fetch any record.
"""

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, nvl, octet_length, substr

from cepmill.llm import arrays
from cepmill.llm.warc_export import PAGE_ID_FIELD, payload_digest
from cepmill.scratch import materialize
from cepmill.skew.joins import salted_join
from cepmill.skew.limits import repartition_for_parallelism
from cepmill.sources.filesystem import HadoopFolder

# Maps sidecar index columns to the header fields they are copied from.
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = "archive string, offset long, length long, " + ", ".join(
    f"{c} string" for c in _INDEXED_HEADERS
)
_REPORT_SCHEMA = "source string, archive string, records long, problem string"
_RECORDS_SCHEMA = (
    "archive string, offset long, headers map<string, string>, payload binary"
)
_INDEX_SUFFIX = ".idx"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 2**20
_BUFFER_BYTES = 2**20


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite each `*.gz` under `source` into the new folder `target`, one gzip member per record.

    Records are copied unchanged, and a task buffers one compressed record at a time. Each archive
    gets a JSON Lines sidecar index, `<archive>.idx`. Both are written to temporary files and renamed
    when complete, so failed or duplicate task attempts leave no partial files at the final paths.

    Returns one row per `source` file with its `archive`, the number of `records`, and a `problem`
    if the file is corrupt or not a WARC. Records before the corruption are kept. An empty file has
    no records.
    """
    source_dir = HadoopFolder(spark, source)
    target_dir = HadoopFolder(spark, target)
    if target_dir.names():
        raise FileExistsError(f"{target} is not empty")
    listing = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    relative_paths = listing.select(
        substr("path", lit(len(source_dir.qualified()) + 2)).alias("source")
    )
    target_fs = target_dir.for_tasks()
    target_fs.base_fs.create_dir(target_fs.base_path)
    rewrite = partial(
        _rewrite_files, origin=source_dir.for_tasks(), target=target_fs, level=level
    )
    return materialize(relative_paths.mapInArrow(rewrite, _REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes: `archive`, `offset`, `length`, `record_type`, `record_id`, `url`."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for any subset of `read_index` rows, splitting large archives across tasks.

    Returns `archive`, `offset`, `headers` keyed by lowercase name, and `payload`: the message body
    for HTTP records, or the whole content block otherwise.
    """
    zone = floor(col("offset") / _BUFFER_BYTES).alias("zone")
    repartitioned = repartition_for_parallelism(
        entries.select("archive", "offset", "length", zone), "archive", "zone"
    )
    fetch = partial(
        _fetch_records, system=HadoopFolder(entries.sparkSession, folder).for_tasks()
    )
    return repartitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch, _RECORDS_SCHEMA
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """List the pages written by `warc_export.write_archives`, based on the payloads read back.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`. A revisit
    reports the payload and page id of the response it refers to, or nulls if that is missing.
    """
    headers = records.headers
    record_metadata = materialize(
        records.select(
            headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            payload_digest(records.payload).alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            nvl(headers["warc-refers-to"], headers["warc-record-id"]).alias("response"),
        )
    )
    responses = record_metadata.filter(record_metadata.record_type == "response")
    revisits = record_metadata.filter(record_metadata.record_type == "revisit")
    resolved = salted_join(
        revisits.select("page_id", "record_type", "response"),
        responses.withColumnRenamed("page_id", "refers_to").drop("record_type"),
        ["response"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _rewrite_files(
    batches: Iterator[pa.RecordBatch],
    origin: FileSystem,
    target: FileSystem,
    level: int,
) -> Iterator[pa.RecordBatch]:
    for source in (name for batch in batches for name in batch["source"].to_pylist()):
        stem = source.rpartition("/")[2].partition(".")[0]
        archive = f"{stem}-{xxhash.xxh3_64_hexdigest(source.encode())}.warc.gz"
        temp_path = f"_draft-{uuid.uuid4().hex}"
        with (
            origin.open_input_stream(source, None, _BUFFER_BYTES) as source_file,
            target.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive_file,
            target.open_output_stream(
                temp_path + _INDEX_SUFFIX, None, _BUFFER_BYTES
            ) as index_file,
        ):
            records = _Recompressor(
                gzip.GzipFile(fileobj=source_file, mode="rb"), level
            )
            for headers, member in records:
                entry = {
                    "archive": archive,
                    "offset": archive_file.tell(),
                    "length": len(member),
                }
                entry |= {
                    column: headers.get(field)
                    for column, field in _INDEXED_HEADERS.items()
                }
                index_file.write(f"{json.dumps(entry)}\n".encode())
                archive_file.write(member)
        for suffix in ("", _INDEX_SUFFIX):
            target.move(temp_path + suffix, archive + suffix)
        report = {"source": [source], "archive": [archive], "records": [records.count]}
        yield pa.record_batch(
            report | {"problem": pa.array([records.problem], pa.string())}
        )


class _Recompressor:
    """Yields each record's headers and gzip member, stopping at EOF or the first corrupt record.

    Only malformed content is reported in `problem`. Disk and network errors fail the task instead.
    """

    def __init__(self, stream: BinaryIO, level: int):
        self._stream, self._level = stream, level
        self.count = 0
        self.problem: str | None = None

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        try:
            while raw_header := self._head():
                headers = _parse_headers(raw_header)
                yield headers, self._member(
                    raw_header, headers.get("content-length", "")
                )
                self.count += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            self.problem = str(error)

    def _head(self) -> bytes:
        while (raw_header := self._stream.readline(_MAX_HEADER_BYTES)).isspace():
            continue
        if raw_header and not raw_header.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        line = raw_header
        while line not in (b"", b"\n", b"\r\n"):
            raw_header += (line := self._stream.readline(_MAX_HEADER_BYTES))
            if not line or len(raw_header) > _MAX_HEADER_BYTES:
                raise ValueError("a record's header does not end")
        return raw_header

    def _member(self, raw_header: bytes, content_length: str) -> bytes:
        if not content_length.isdecimal():
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(self._level, wbits=_GZIP_WBITS)
        chunks = [compressor.compress(raw_header)]
        remaining = int(content_length)
        while remaining:
            if not (chunk := self._stream.read(min(remaining, _BUFFER_BYTES))):
                raise EOFError("a record is shorter than its Content-Length")
            chunks.append(compressor.compress(chunk))
            remaining -= len(chunk)
        return b"".join([*chunks, compressor.compress(_RECORD_END), compressor.flush()])


def _fetch_records(
    batches: Iterator[pa.RecordBatch], system: FileSystem
) -> Iterator[pa.RecordBatch]:
    """Fetch records, coalescing contiguous gzip members in the same `zone` into a single read."""
    for batch in batches:
        offset, length, zone = (
            batch[name].to_numpy() for name in ("offset", "length", "zone")
        )
        skipped_bytes = offset - arrays.counts_to_offsets(length)[:-1]
        read_starts = arrays.run_starts(
            arrays.factorize(batch["archive"]), zone, skipped_bytes
        )
        for first, end in pairwise([*read_starts, len(batch)]):
            member_offsets = arrays.counts_to_offsets(length[first:end])
            with system.open_input_file(
                batch["archive"][first].as_py()
            ) as archive_file:
                data = archive_file.read_at(member_offsets[-1], offset[first])
            headers, payloads = zip(
                *(_parse_member(data[a:b]) for a, b in pairwise(member_offsets))
            )
            yield (
                batch[first:end]
                .select(["archive", "offset"])
                .append_column(
                    "headers", pa.array(headers, pa.map_(pa.string(), pa.string()))
                )
                .append_column("payload", pa.array(payloads, pa.binary()))
            )


def _parse_member(member: bytes) -> tuple[dict[str, str], bytes]:
    record = zlib.decompress(member, _GZIP_WBITS).removesuffix(_RECORD_END)
    raw_header, block = _BLANK_LINE_PATTERN.split(record, maxsplit=1)
    headers = _parse_headers(raw_header)
    if headers.get("content-type", "").startswith("application/http"):
        return headers, b"".join(_BLANK_LINE_PATTERN.split(block, maxsplit=1)[1:])
    return headers, block


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }
