import os
import time
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.hostile_data import write_adversarial_tables
from tests.query_columns import COLUMNS
from tests.support import collect_rows
from thumbtrace.session import build_session
from thumbtrace.sources.scratch import Scratch
from thumbtrace.sources.tables import FeedbackTable, TraceIndex


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """The session's time zone is an awkward one, so that any dependence on it fails a test."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        # As on a cluster, a task that fails is tried again.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        # The tests are many short jobs, which the JVM's quick compiler serves best.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("thumbtrace-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark) -> Scratch:
    return Scratch(spark)


@pytest.fixture
def feedback(spark, tmp_path) -> FeedbackTable:
    table = FeedbackTable(spark, str(tmp_path / "feedback"))
    table.create()
    return table


@pytest.fixture
def index(spark, tmp_path) -> TraceIndex:
    table = TraceIndex(spark, str(tmp_path / "trace_index"))
    table.create()
    return table


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, hostile_dir) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for file in Path(hostile_dir).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), folder / file.name)
    return str(folder)


@pytest.fixture(scope="session")
def partitioned_dir(spark, tmp_path_factory, sample_dir) -> str:
    """The sample tables, some of them with a column that is only in their folder names."""
    folder = tmp_path_factory.mktemp("partitioned")
    columns = {
        "feedback": "link_mode",
        "traces": "batch_no",
        "submissions": "schema_version",
        "trace_index": None,
    }
    for name, partitions in columns.items():
        rows = spark.read.parquet(f"{sample_dir}/{name}.parquet")
        rows.write.parquet(f"{folder}/{name}.parquet", partitionBy=partitions)
    return str(folder)


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request) -> str:
    """Runs a test once on the sample tables and once on small tables full of ties, repeats and odd values."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def started_queries(request, spark) -> Iterator[dict[str, Future]]:
    """The runs of all selected tests that take a `result`. On small tables one query alone leaves most cores idle.

    They get a session without the recommended settings, on which their results must not depend. A run fails if its
    columns are not those listed for the query.
    """

    def run(query, data_dir: str) -> list[dict]:
        rows = query(spark.newSession(), data_dir)
        if query.__name__ in COLUMNS:
            assert rows.dtypes == [
                tuple(column.split()) for column in COLUMNS[query.__name__].split(",")
            ]
        return collect_rows(rows)

    pool, runs = ThreadPoolExecutor(max_workers=6), {}
    for test in request.session.items:
        if "result" in test.fixturenames:
            given = test.callspec.params
            runs[test.nodeid] = pool.submit(
                run, given["query"], request.getfixturevalue(f"{given['data_dir']}_dir")
            )
    yield runs
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries, query, data_dir) -> list[dict]:
    """The rows that the test's `query` gives on its `data_dir`."""
    return started_queries.pop(request.node.nodeid).result()
