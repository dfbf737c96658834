"""Tests for lossless WARC round trips and index lookups by URL and domain. All pages are synthetic."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, conflicting_columns, table
from tests.support import NOW, collect_by_key
from thumbtrace.llm.capture_index import find_domains, find_urls, url_key, write_index
from thumbtrace.llm.warc import resolve_revisits, read_records, write_archives

EDGE_CASE_URLS = [
    None,
    "",
    "no scheme",
    "a.test/x\r\nWARC-Type: revisit",
    "é.test/\u2028\U0001f642",
    "://",
    "#",
    "?",
]
HOSTS = ["b.test", "m.b.test:81", "ab.test"]
PAGES = [
    *zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS),
    ("http://a.test/framing", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    *[("https://hot.test/", f"version {i % 3}") for i in range(60)],
    *[(f"http://{host}/{i}", f"<p>{i}</p>") for host in HOSTS for i in range(20)],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> SimpleNamespace:
    """Write an archive and a multi-shard index with small blocks to a directory whose name needs escaping."""
    session = spark.newSession()
    output_dir = tmp_path_factory.mktemp("warc") / "a 100% crawl"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    urls, payloads = map(list, zip(*PAGES))
    pages_df = table(
        session,
        page_id=list(range(len(PAGES))),
        url=urls,
        html=payloads,
        **conflicting_columns(len(PAGES), "payload"),
    )
    captures_df = write_archives(pages_df, f"{output_dir}/records", NOW)
    write_index(captures_df, f"{output_dir}/index", block_lines=4)
    return SimpleNamespace(
        pages=pages_df,
        captures=captures_df,
        records=f"{output_dir}/records",
        index=f"{output_dir}/index",
    )


def page_ids(captures_df) -> list[int]:
    return sorted(row.page_id for row in captures_df.collect())


def test_pages_round_trip_through_archive_and_index(archive):
    records_df = resolve_revisits(
        read_records(find_urls(archive.pages, archive.index), archive.records)
    )
    max_id_by_payload = {html or "": page_id for page_id, (_, html) in enumerate(PAGES)}
    actual = collect_by_key(
        records_df, "page_id", "payload", "payload_bytes", "record_type", "refers_to"
    )
    for page_id, (_, html) in enumerate(PAGES):
        expected_metadata = (
            ("response", None)
            if max_id_by_payload[html or ""] == page_id
            else ("revisit", max_id_by_payload[html or ""])
        )
        assert actual.pop(page_id) == (
            (html or "").encode(),
            len((html or "").encode()),
            *expected_metadata,
        )
    assert not actual


def test_output_files_are_valid_warc(archive):
    headers = []
    for file in Path(archive.records).glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = (
                    line.decode().removesuffix("\r\n")
                    for line in iter(stream.readline, b"\r\n")
                )
                headers.append(dict(line.split(": ", 1) for line in lines))
                stream.read(int(headers[-1]["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    headers_by_id = {
        fields["WARC-Record-ID"]: fields
        for fields in headers
        if fields["WARC-Type"] != "warcinfo"
    }
    assert len(headers_by_id) == len(PAGES) and {
        fields["WARC-Date"] for fields in headers
    } == {"2026-04-01T00:00:00Z"}
    assert "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" in {
        fields["WARC-Payload-Digest"] for fields in headers_by_id.values()
    }
    for fields in headers_by_id.values():
        original = headers_by_id[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            fields["WARC-Payload-Digest"],
        )


def test_index_shards_and_blocks_are_sorted_by_key(archive):
    directories = sorted(
        json.loads(file.read_text())
        for file in Path(archive.index).glob("*.directory.json")
    )
    for directory in directories:
        keys = [
            key
            for first_key, last_key, _, _ in directory
            for key in (first_key, last_key)
        ]
        assert keys == sorted(keys)
    assert (
        sum(
            any("test,hot)/" in block[:2] for block in directory)
            for directory in directories
        )
        > 1
    )


def test_lookups_return_all_captures_for_url_or_domain(spark, archive):
    lookup_df = table(
        spark,
        url=[
            "HTTP://www.Hot.test:80#top",
            "https://hot.test/",
            "http://b.test/1",
            "http://z.test/",
        ],
    )
    assert page_ids(find_urls(lookup_df, archive.index)) == [
        page_id
        for page_id, (url, _) in enumerate(PAGES)
        if url in ("https://hot.test/", "http://b.test/1")
    ]
    assert page_ids(
        find_domains(table(spark, domain=["b.test", "m.b.test"]), archive.index)
    ) == list(range(69, 109))


def test_url_keys_start_with_reversed_host(spark):
    expected = {
        "https://me@www.Blog.example.org.:443/A?b#c": "org,example,blog)/A?b",
        "a.test:8080?q": "test,a:8080)/?q",
    }
    assert (
        collect_by_key(
            table(spark, url=list(expected)).withColumn("key", url_key(col("url"))),
            "url",
            "key",
        )
        == expected
    )


def test_skips_revisit_records_for_small_payloads_and_deduplicates_by_id(
    spark, tmp_path
):
    pages_df = table(
        spark,
        page_id=[1, 2, 3, -4, -4, None],
        url=[None] * 6,
        html=["a", "a", "bb", "bb", "a", "bb"],
    )
    captures_df = write_archives(pages_df, str(tmp_path), NOW, min_revisit_bytes=2)
    assert collect_by_key(captures_df, "page_id", "record_type") == {
        1: "response",
        2: "response",
        3: "response",
        -4: "revisit",
    }


def test_rotates_files_and_detects_corrupted_payload(spark, tmp_path):
    pages_df = table(
        spark,
        1,
        page_id=[1, 2],
        url=["a", "b"],
        html=["a" * 3_000_000, "b" * 3_000_000],
    )
    captures_df = write_archives(pages_df, str(tmp_path), NOW, file_bytes=1)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2
    capture = captures_df.filter("page_id = 1").first()
    # Deliberately corrupt the payload so that digest validation fails.
    record = gzip.decompress((tmp_path / capture.file).read_bytes()[capture.offset :])
    corrupted_record = gzip.compress(record.replace(b"a" * 99, b"c" * 99))
    (tmp_path / "damaged").write_bytes(corrupted_record)
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(
            table(spark, file=["damaged"], offset=[0], length=[len(corrupted_record)]),
            str(tmp_path),
        ).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    pages_df = table(spark, page_id=[], url=[], html=[])
    write_index(
        write_archives(pages_df, f"{tmp_path}/records", NOW), f"{tmp_path}/index"
    )
    captures_df = find_urls(table(spark, url=["http://a.test/"]), f"{tmp_path}/index")
    assert not resolve_revisits(
        read_records(captures_df, f"{tmp_path}/records")
    ).collect()
