"""A two-level index from URLs to captures.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains are adjacent. Each task
writes its key range as a shard: gzip blocks of lines, plus a directory with the first and last key of each block.
A lookup binary-searches the shard bounds and then the shard's directory, and reads only the blocks it needs.
"""

import gzip
import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from thumbtrace.llm.archive_files import (
    SharedFolder,
    attempt_file_name,
    resolve_folder_uri,
)
from thumbtrace.llm.arrays import Batches
from thumbtrace.llm.frames import lowercase_ascii
from thumbtrace.llm.warc import CAPTURE_SCHEMA
from thumbtrace.sources.filesystem import StoragePath

# Groups: host, port, and path with query. Scheme, user info and fragment are excluded from the key.
_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(\[[^/?#\]]*+\]|[^/?#:]*+)(:[^/?#]*+)?([^#]*+)"
# Keys contain no characters at or below 0x20, so appending a space gives an exclusive upper bound for an exact match.
_KEY_TERMINATOR = " "
_SHARDS_SCHEMA = "first string, last string, name string"
_LINES_PER_BATCH = 4096


def url_key(url: Column) -> Column:
    """Build a SURT-style key: `https://www.Blog.example.org:443/a?b#c` becomes `org,example,blog)/a?b`.

    A null URL is treated as empty.
    """
    escaped_url = regexp_replace(coalesce(url, lit("")), r"[\x00-\x20]", "%20")
    host, port, path_and_query = (
        regexp_extract(escaped_url, _URL, group) for group in (1, 2, 3)
    )
    labels = split(regexp_replace(lowercase_ascii(host), r"^www\.|\.\z", ""), r"\.")
    return concat(
        array_join(reverse(labels), ","),
        regexp_replace(port, r"^:(80|443)?\z", ""),
        lit(")/"),
        regexp_replace(path_and_query, "^/", ""),
    )


def write_index(captures: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Write a capture index to a new folder. The sort key includes `page_id`, so a hot URL can span several shards."""
    spark = captures.sparkSession
    uri = resolve_folder_uri(spark, folder)

    def write_shard(batches: Batches) -> Batches:
        blocks = batched(
            (line for batch in batches for line in batch["line"].to_pylist()),
            block_lines,
        )
        if not (first_block := next(blocks, None)):
            return
        name = attempt_file_name()
        index_folder = SharedFolder(uri)
        directory = []
        with index_folder.create(f"{name}.cdxj.gz") as stream:
            for lines in chain([first_block], blocks):
                block = gzip.compress(
                    "".join(f"{line}\n" for line in lines).encode(),
                    compresslevel=6,
                    mtime=0,
                )
                directory.append(
                    (
                        _parse_key(lines[0]),
                        _parse_key(lines[-1]),
                        stream.tell(),
                        stream.write(block),
                    )
                )
        with index_folder.create(f"{name}.directory.json") as stream:
            stream.write(json.dumps(directory).encode())
        yield pa.record_batch(
            {"first": [directory[0][0]], "last": [directory[-1][1]], "name": [name]}
        )

    StoragePath(spark, folder).make_folder()
    keyed_df = captures.withColumn("key", url_key(col("url")))
    sorted_df = keyed_df.repartitionByRange("key", "page_id").sortWithinPartitions(
        "key", "page_id"
    )
    lines = sorted_df.select(
        concat_ws(" ", "key", to_json(struct(*CAPTURE_SCHEMA.names))).alias("line")
    )
    lines.mapInArrow(write_shard, _SHARDS_SCHEMA).write.parquet(f"{folder}/shards")


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Look up captures by the key of each `url`, returning each capture once. Unknown URLs produce no rows."""
    keys = urls.select(url_key(col("url")).alias("low")).distinct()
    return _find_ranges(
        keys.withColumn("high", concat("low", lit(_KEY_TERMINATOR))), folder
    )


def find_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Return the distinct captures for each `domain` and its subdomains, on any port."""
    host = substring_index(url_key(col("domain")), ")", 1)
    ranges = (
        struct(
            concat(host, lit(sep)).alias("low"),
            concat(host, lit(chr(ord(sep) + 1))).alias("high"),
        )
        for sep in "),:"
    )
    return _find_ranges(
        domains.select(inline(array(*ranges))).distinct(), folder
    ).distinct()


def _find_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures with keys in `[low, high)`. The task closure includes the key bounds of every shard."""
    spark = ranges.sparkSession
    uri = resolve_folder_uri(spark, folder)
    shards = sorted(
        map(
            tuple,
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards").collect(),
        )
    )

    def find_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
        overlapping = (
            _find_overlapping(shards, low, high)
            for low, high in zip(lows.to_pylist(), highs.to_pylist())
        )
        return pa.array(
            [[name for _, _, name in entries] for entries in overlapping],
            pa.list_(pa.string()),
        )

    def read_blocks(batches: Batches) -> Batches:
        requests = (request for batch in batches for request in batch.to_pylist())
        for name, shard_requests in groupby(requests, itemgetter("shard")):
            for lines in batched(
                _search_shard(SharedFolder(uri), name, shard_requests), _LINES_PER_BATCH
            ):
                yield pa.record_batch(
                    {"capture": [line.partition(" ")[2] for line in lines]}
                )

    requests = ranges.withColumn(
        "shard", explode(arrow_udf(find_shards, "array<string>")("low", "high"))
    )
    requests = requests.repartition("shard").sortWithinPartitions("shard", "low")
    raw_df = requests.mapInArrow(read_blocks, "capture string")
    return raw_df.select(
        from_json("capture", from_arrow_schema(CAPTURE_SCHEMA)).alias("capture")
    ).select("capture.*")


def _search_shard(
    index_folder: SharedFolder, name: str, requests: Iterable[dict]
) -> Iterator[str]:
    """Yield the shard's lines in the requested key ranges. If the ranges are sorted, no block is read twice."""
    with index_folder.open(f"{name}.directory.json") as stream:
        directory = json.loads(stream.read())
    with index_folder.open(f"{name}.cdxj.gz") as shard_file:

        @lru_cache(maxsize=2)
        def read_block(offset: int, length: int) -> list[str]:
            return re.findall(
                "[^\n]+", gzip.decompress(shard_file.read_at(length, offset)).decode()
            )

        for low, high in map(itemgetter("low", "high"), requests):
            for _, _, offset, length in _find_overlapping(directory, low, high):
                lines = read_block(offset, length)
                yield from lines[
                    bisect_left(lines, low, key=_parse_key) : bisect_left(
                        lines, high, key=_parse_key
                    )
                ]


def _find_overlapping(entries: Sequence, low: str, high: str) -> Sequence:
    """Binary-search sorted `(first_key, last_key, ...)` entries for those that overlap `[low, high)`."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_left(
            entries, high, key=itemgetter(0)
        )
    ]


def _parse_key(line: str) -> str:
    return line[: line.index(" ")]
