"""Export feedback in layouts suited to analytics."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructField, StructType

from thumbtrace.functions.times import current_time, utc_date
from thumbtrace.operators.traces import get_model_calls
from thumbtrace.reports.ratings import rated_calls
from thumbtrace.schemas import FEEDBACK_SCHEMA


def publish_rated_calls(feedback: DataFrame, traces: DataFrame, base_path: str) -> str:
    """Join linked feedback to the model calls it rates, write it under `base_path`, and return the new directory."""
    location = _new_version_path(base_path)
    rated_calls(feedback, get_model_calls(traces)).write.parquet(location)
    return location


class DailyExport:
    """A feedback export partitioned by UTC ingest date to enable partition pruning.

    Each export gets a new `location` under `base_path`, so it can only overwrite its own partitions.
    """

    def __init__(self, feedback: DataFrame, base_path: str) -> None:
        self._spark = feedback.sparkSession
        self.location = _new_version_path(base_path)
        self._writer(feedback).parquet(self.location)

    def rewrite(self, feedback: DataFrame) -> None:
        """Overwrite only the date partitions present in `feedback`."""
        self._writer(feedback).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.location)

    def read(self) -> DataFrame:
        """Read the exported rows, including the `ingest_date` partition column."""
        export_schema = StructType(
            [*FEEDBACK_SCHEMA, StructField("ingest_date", DateType())]
        )
        return self._spark.read.schema(export_schema).parquet(self.location)

    @staticmethod
    def _writer(feedback: DataFrame):
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        export_df = feedback.select(
            *FEEDBACK_SCHEMA.names, utc_date("ingested_at").alias("ingest_date")
        )
        return export_df.hint("rebalance", "ingest_date").write.partitionBy(
            "ingest_date"
        )


def _new_version_path(base_path: str) -> str:
    return f"{base_path}/edition-{current_time():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
