"""Create, register and compact the feedback table and trace index shared by the other jobs."""

from pyspark.sql import SparkSession

from thumbtrace.sources.tables import FeedbackTable, TraceIndex


def create_tables(
    spark: SparkSession, feedback_path: str, index_path: str
) -> tuple[FeedbackTable, TraceIndex]:
    """Create the feedback table and trace index if they do not exist. Existing tables are left unchanged."""
    tables = FeedbackTable(spark, feedback_path), TraceIndex(spark, index_path)
    for table in tables:
        table.create()
    return tables


def register_tables(
    spark: SparkSession,
    feedback_path: str,
    index_path: str,
    feedback_name: str | None,
    index_name: str | None,
) -> None:
    """Register the tables in the catalog so that SQL queries see their current rows after every job."""
    for table, name in (FeedbackTable(spark, feedback_path), feedback_name), (
        TraceIndex(spark, index_path),
        index_name,
    ):
        if name:
            table.require().register(name)


def compact_tables(
    spark: SparkSession, feedback_path: str, index_path: str
) -> list[str]:
    """Merge streamed links and index updates into the base data. Safe to run while the streams are active.

    Returns the superseded directories, which their owner can delete once no running query reads them.
    """
    superseded_paths = []
    for table in FeedbackTable(spark, feedback_path), TraceIndex(spark, index_path):
        table.require().compact()
        superseded_paths += table.superseded()
    return superseded_paths
