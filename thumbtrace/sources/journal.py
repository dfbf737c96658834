"""Structured event logging for jobs."""

import json
import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thumbtrace.functions.times import current_time
from thumbtrace.sources.filesystem import StoragePath

_LOG = logging.getLogger("thumbtrace")


class EventLogger:
    """Logs each event as a JSON line and, if given a location, also persists it there for Spark to read."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, location) if location else None
        if self._folder:
            self._folder.make_folder()

    def record(self, event: str, **fields) -> None:
        """Log an event. This does not trigger a Spark job, so it also works while the cluster is failing."""
        now = current_time()
        line = json.dumps({"event": event, "recorded_at": now.isoformat(), **fields})
        _LOG.info(line)
        if self._folder:
            (self._folder / f"{now:%Y%m%dT%H%M%S%f}-{uuid4().hex}.json").write_text(
                line + "\n"
            )

    def read(self, schema: StructType) -> DataFrame:
        """Read the persisted events with the given schema."""
        if not self._folder:
            raise ValueError(
                "this journal only logs; give it a location to keep its records"
            )
        return self._spark.read.schema(schema).json(str(self._folder))
