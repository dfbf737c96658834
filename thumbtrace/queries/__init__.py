"""Entry points that run each job and report on a directory of Parquet tables: `query(spark, data_dir) -> DataFrame`.

The input directory is never modified. Jobs write to working copies in the shared checkpoint directory. Each `*_sql`
module provides equivalent DuckDB SQL for its sibling module; the tests compare their results.
"""
