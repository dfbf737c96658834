"""Test that Parquet reads are parallelized and that `benchmark_overlap` and `url_verdicts` run entirely in the JVM."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import parametrize_queries
from thumbtrace.llm import queries
from thumbtrace.llm.frames import Checkpoints, read_parquet_parallel


def test_repartitions_single_medium_file_but_not_directory(spark, tmp_path, capsys):
    pq.write_table(
        pa.table({"text": [Random(n).randbytes(40_000) for n in range(100)]}),
        tmp_path / "one.parquet",
    )
    for path, expect_shuffle in ((tmp_path / "one.parquet", True), (tmp_path, False)):
        df = read_parquet_parallel(spark, str(path))
        df.explain()
        assert ("Exchange" in capsys.readouterr().out, df.count()) == (
            expect_shuffle,
            100,
        )


@parametrize_queries(queries.benchmark_overlap, queries.url_verdicts)
def test_query_plans_use_only_builtin_expressions(
    spark, sample_dir, query, monkeypatch, capsys
):
    session = spark.newSession()
    original_keep = Checkpoints.keep

    def explain_and_checkpoint(checkpoints, df):
        if checkpoints.spark is session:
            df.explain()
        return original_keep(checkpoints, df)

    monkeypatch.setattr(Checkpoints, "keep", explain_and_checkpoint)
    query(session, sample_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") >= 3 and not re.search(
        "Python|Pandas|Arrow|RDD", plans
    )
