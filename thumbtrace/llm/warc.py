"""Write pages to WARC 1.1 archives with deduplicated payloads, and read individual records back by byte range.

Each record is a separate gzip member. A capture is an index row that locates a record by `file`, `offset` and `length`.
A retried task writes new files, and the captures reference only the files from the successful attempt.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from thumbtrace.llm.archive_files import (
    SharedFolder,
    attempt_file_name,
    resolve_folder_uri,
)
from thumbtrace.llm.arrays import CHUNK_BYTES, Batches, chunk_ranges
from thumbtrace.llm.frames import Checkpoints, deduplicate_by_id, repartition_by
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.reduction import max_per_key
from thumbtrace.sources.filesystem import StoragePath

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
}
CAPTURE_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
)

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_BLANK_LINE = b"\r\n\r\n"
# Requested records that start in the same file span of this size are read by the same task.
_READ_SPAN_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record for each page (`page_id`, `url`, `html`) into a new folder, and return the captures.

    The payload is the UTF-8 encoded `html`, or empty if null. Among identical payloads of at least `min_revisit_bytes`,
    the one with the largest `page_id` is written as a response and the rest as revisits of it. Files roll over soon
    after reaching `file_bytes`. In headers, a null or empty URL becomes `about:blank`, and whitespace and control
    characters are percent-encoded.

    Rows with a null `page_id` are dropped, and the rest are deduplicated by `page_id`, keeping the maximum `html`.
    Other columns are ignored. Empty input writes no archive.
    """
    spark = pages.sparkSession
    pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", "html"),
        "page_id",
        "html",
        "url",
    )
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    writer = _WarcWriter(resolve_folder_uri(spark, folder), captured_at, file_bytes)
    StoragePath(spark, folder).make_folder()
    with Checkpoints(spark) as checkpoints:
        records = pages.join(
            checkpoints.keep(_find_revisits(pages, min_revisit_bytes, checkpoints)),
            "page_id",
            "left",
        )
        captures = records.mapInArrow(
            writer.write_records, from_arrow_schema(CAPTURE_SCHEMA)
        )
        captures.write.parquet(f"{folder}/captures")
    return spark.read.schema(captures.schema).parquet(f"{folder}/captures")


def read_records(
    captures: DataFrame, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the record for each capture, including `page_id`, `url`, `record_type`, `payload_digest` and `refers_to`.

    Fails if a response does not match its digest. Revisits have null `payload_bytes` and `payload`; see
    `resolve_revisits`.
    """
    uri = resolve_folder_uri(captures.sparkSession, folder)

    def read_ranges(batches: Batches) -> Batches:
        records, batch_bytes = [], 0
        for member in _read_gzip_members(batches, SharedFolder(uri)):
            record = _parse_record(member)
            records.append(record if with_payloads else record | {"payload": None})
            if (batch_bytes := batch_bytes + len(member)) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    ranges = repartition_by(
        captures.select("file", "offset", "length"),
        "file",
        expr(f"offset div {_READ_SPAN_BYTES}"),
    )
    return ranges.sortWithinPartitions("file", "offset").mapInArrow(
        read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` and `payload_bytes` from the referenced response, if present in `records`."""
    records = Checkpoints(records.sparkSession).keep(records)
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr("page_id AS refers_to", "payload_bytes", "payload")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload")
    return responses.unionByName(skew_safe_join(revisits, originals, "refers_to"))


def _find_revisits(
    pages: DataFrame, min_bytes: int, checkpoints: Checkpoints
) -> DataFrame:
    """Map each duplicate page to its original. Payloads are compared by SHA-256 to avoid shuffling by their content."""
    candidates = pages.where(length("payload") >= min_bytes)
    hashed = checkpoints.keep(
        candidates.select(
            "page_id", "url", unhex(sha2("payload", 256)).alias("content")
        )
    )
    originals = max_per_key(
        hashed, ["content"], ["page_id", "url"], copies=count("*")
    ).where("copies > 1")
    originals = originals.selectExpr(
        "content", "page_id AS refers_to", "url AS original_url"
    )
    revisits = skew_safe_join(
        hashed.drop("url"), originals, "content", how="inner"
    ).where("page_id != refers_to")
    return revisits.drop("content")


class _WarcWriter:
    """Writes the WARC files for one collection. Each page's record ID ends with its `page_id`."""

    def __init__(self, uri: str, captured_at: datetime, file_bytes: int) -> None:
        self._uri, self._file_bytes = uri, file_bytes
        self._collection = uuid4()
        self._date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_records(self, batches: Batches) -> Batches:
        chunks = (
            batch[row_range].to_pylist()
            for batch in batches
            for row_range in chunk_ranges(batch["payload"])
        )
        pages = next(chunks, None)
        while pages:
            file_name = f"{attempt_file_name()}.warc.gz"
            with SharedFolder(self._uri).create(file_name) as stream:
                fields = {
                    "WARC-Filename": file_name,
                    "Content-Type": "application/warc-fields",
                }
                stream.write(
                    self._record(
                        "warcinfo",
                        file_name,
                        fields,
                        b"format: WARC File Format 1.1\r\n",
                    )
                )
                while pages:
                    yield pa.RecordBatch.from_pylist(
                        [self._append(page, stream, file_name) for page in pages],
                        CAPTURE_SCHEMA,
                    )
                    pages = next(chunks, None)
                    if stream.tell() >= self._file_bytes:
                        break

    def _append(self, page: dict, stream: pa.NativeFile, file_name: str) -> dict:
        payload = page["payload"]
        digest = _payload_digest(page["payload"])
        http_header = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
            % len(payload)
        )
        fields = {
            "WARC-Target-URI": _header_uri(page["url"]),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page["refers_to"] is None:
            record_type = "response"
            block = http_header + _BLANK_LINE + payload
        else:
            record_type = "revisit"
            block = http_header + _BLANK_LINE
            fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": self._record_id(page["refers_to"]),
                "WARC-Refers-To-Target-URI": _header_uri(page["original_url"]),
                "WARC-Refers-To-Date": self._date,
            }
        location = {"file": file_name, "offset": stream.tell()}
        location["length"] = stream.write(
            self._record(record_type, page["page_id"], fields, block)
        )
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "record_type": record_type,
            "payload_digest": digest,
        } | location

    def _record(
        self,
        record_type: str,
        id_suffix: int | str,
        fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(id_suffix),
            "WARC-Date": self._date,
        } | fields
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items()),
            f"Content-Length: {len(block)}",
        ]
        return gzip.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
            compresslevel=4,
            mtime=0,
        )

    def _record_id(self, id_suffix: int | str) -> str:
        return f"<{self._collection.urn}#{id_suffix}>"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _read_gzip_members(ranges: Batches, folder: SharedFolder) -> Iterator[bytes]:
    locations = (location for batch in ranges for location in batch.to_pylist())
    for file_name, file_locations in groupby(locations, itemgetter("file")):
        with folder.open(file_name) as archive:
            for location in file_locations:
                yield gzip.decompress(
                    archive.read_at(location["length"], location["offset"])
                )


def _parse_record(member: bytes) -> dict:
    header, _, body = member.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record = {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if record["record_type"] == "revisit":
        return record | {"refers_to": _parse_page_id(fields["WARC-Refers-To"])}
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    if _payload_digest(payload) != record["payload_digest"]:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return record | {"payload_bytes": len(payload), "payload": payload}


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rpartition("#")[2].removesuffix(">"))
