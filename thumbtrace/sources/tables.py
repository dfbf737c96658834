"""Tables managed by the jobs.

Parquet cannot be updated in place, so each table has a `rows` directory of base data and, if it is mutable, a narrow
change log in `changes`. Reads merge the two with a regular join. Write cost is proportional to the data added or changed.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructField, StructType

from thumbtrace import schemas
from thumbtrace.functions.times import utc_date
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.linking import link_merge_expressions, unmatched
from thumbtrace.operators.reduction import max_per_key
from thumbtrace.operators.traces import merge_trace_batches, one_row_per_trace
from thumbtrace.sources.batches import BatchStore, Contents
from thumbtrace.sources.filesystem import StoragePath
from thumbtrace.sources.inputs import create_empty_df

Transform = Callable[[DataFrame], DataFrame]


class Table:
    """A table that supports appends and occasional rewrites. Partitioned by the date of `dated_by`, if given."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        dated_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self._root = StoragePath(spark, location)
        self._rows = BatchStore(
            spark, f"{self._root}/rows", schema, dated_by, sorted_by
        )

    def exists(self) -> bool:
        """Return whether a table, even an empty one, has been written at this location."""
        return any(self._rows.contents())

    def require(self) -> Self:
        """Raise if the table does not exist, so that a mistyped location does not silently create a new one."""
        if not self.exists():
            raise FileNotFoundError(
                f"there is no table at {self.location}; provision it first"
            )
        return self

    def create(self) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self._rows.add(create_empty_df(self.spark, self.schema))

    def adopt(self, source: str) -> None:
        """Add an existing Parquet file or directory to the table without copying it. The source must not change."""
        self._rows.adopt(source)
        self.refresh_views()

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._stored(self._rows.contents())

    def written(self, label: str) -> DataFrame | None:
        """Return the rows written by the last append if it had this label, otherwise None."""
        return self._rows.written(label)

    def appends(self) -> int:
        """Return the number of appends so far."""
        return self._rows.contents().last_batch

    def appended(self) -> DataFrame:
        """Return the rows appended since `adopt` or the last rewrite, as originally written."""
        return self._stored(self._rows.contents().unfolded._replace(adopted=None))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows atomically, skipping the write if the last append had this label. Returns the stored rows."""
        self._rows.fold_when_due()
        stored_df = self._rows.add(df, label)
        self.refresh_views()
        return stored_df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.rewrite(lambda _current_df: df)

    def rewrite(self, transform: Transform) -> None:
        """Overwrite the table with `transform` applied to its rows. Concurrent appends and updates are preserved."""
        self._fold(self._rows.contents(), transform)

    def rewrite_dates(
        self, affected_df: DataFrame | None, transform: Transform
    ) -> None:
        """Apply `transform` to the date partitions that occur in `affected_df` or in recent appends."""
        self._fold(self._rows.reached_by(self._rows.contents(), affected_df), transform)

    def compact(self) -> None:
        """Compact recent appends into their date partitions."""
        contents = self._rows.contents()
        if contents.batches or contents.adopted:
            self.rewrite_dates(None, lambda df: df)

    def superseded(self) -> list[str]:
        """Return the paths the table no longer uses. Purged rows remain in storage until the owner deletes these."""
        return self._rows.superseded()

    def register(self, name: str) -> None:
        """Register the table as a catalog view. The name is persisted, and every write refreshes the view."""
        self._define_view(name, self._as_sql())
        (self._root / "_names" / name).make_folder()

    def refresh_views(self) -> None:
        """Point the table's views at its current directories, retrying if another job writes concurrently."""
        view_names = (self._root / "_names").find("*")
        query = None
        while view_names and query != (query := self._as_sql()):
            for name in view_names:
                self._define_view(name, query)

    def _define_view(self, name: str, query: str) -> None:
        quoted = ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(quoted) else 'CREATE'} VIEW {quoted} AS {query}"
        )

    def _as_sql(self) -> str:
        return (
            f"SELECT * EXCEPT (batch) FROM ({self._rows.as_sql(self._rows.contents())})"
        )

    def _stored(self, contents: Contents) -> DataFrame:
        return self._rows.read(contents).drop("ingest_date", "batch")

    def _fold(self, contents: Contents, transform: Transform) -> None:
        self._rows.fold(contents, transform(self._stored(contents)))
        self.refresh_views()


class MergeOnReadTable(Table):
    """Base rows plus a change log. Applying a change is idempotent, so the two need not be committed atomically.

    The change log is always listed first, so every row it references is included in the base rows listed afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        changes: StructType,
        **layout,
    ) -> None:
        super().__init__(spark, location, schema, **layout)
        self._changes = BatchStore(spark, f"{self._root}/changes", changes)

    def read(self) -> DataFrame:
        changes = self._changes.contents()
        return self._applied(changes, super().read())

    def rewrite(self, transform: Transform) -> None:
        changes = self._changes.contents()
        self._absorb(changes, self._rows.contents(), transform)

    def compact(self) -> None:
        """Compact the change log and recent appends into their date partitions."""
        changes = self._changes.contents()
        base = self._rows.contents()
        self._absorb(
            changes,
            self._rows.reached_by(base, self._changes.read(changes)),
            lambda df: df,
        )

    def superseded(self) -> list[str]:
        return super().superseded() + self._changes.superseded()

    def _applied(self, changes: Contents, base_df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _decisive(self, changes: DataFrame) -> DataFrame:
        """Deduplicate changes, keeping the one that takes precedence for each key."""
        raise NotImplementedError

    def _change(self, changes: DataFrame, label: str | None = None) -> DataFrame:
        self._changes.fold_when_due(self._decisive)
        stored_df = self._changes.add(changes, label)
        self.refresh_views()
        return stored_df

    def _absorb(self, changes: Contents, base: Contents, transform: Transform) -> None:
        rewritten_df = transform(self._applied(changes, self._stored(base)))
        if changes.last_batch:
            with self._changes.folding(
                changes, create_empty_df(self.spark, self._changes.schema)
            ):
                self._rows.fold(base, rewritten_df)
        else:
            self._rows.fold(base, rewritten_df)
        self.refresh_views()


class UpsertTable(MergeOnReadTable):
    """A table with one row per key and last-write-wins semantics. Keys must not be null."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, keys: list[str]
    ) -> None:
        super().__init__(spark, location, schema, changes=schema)
        self._keys = keys
        self._is_replaced = " AND ".join(
            ["later.batch > held.batch", *(f"later.{key} = held.{key}" for key in keys)]
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Update existing keys and insert new ones. Expects one row per key and returns the stored rows."""
        return self._change(df, label)

    def matching(self, df: DataFrame, join_key: str) -> DataFrame:
        """Return the table rows whose `join_key` value occurs in `df` (a left semi join)."""
        return self.narrowed(
            lambda versions: skew_safe_join(
                versions, df.select(join_key).distinct(), join_key, how="left_semi"
            )
        )

    def narrowed(self, filter_fn: Transform) -> DataFrame:
        """Return `filter_fn(read())`, pushing the filter down so stored row versions are scanned but not shuffled."""
        changes = self._changes.contents()
        return self._applied(changes, self._stored(self._rows.contents()), filter_fn)

    def _applied(
        self,
        changes: Contents,
        base_df: DataFrame,
        filter_fn: Transform = lambda df: df,
    ) -> DataFrame:
        if not changes.last_batch:
            return filter_fn(base_df)
        updates_df = self._changes.read(changes).drop("ingest_date")
        versions_df = filter_fn(base_df.withColumn("batch", lit(0)).union(updates_df))
        return (
            versions_df.alias("held")
            .join(updates_df.alias("later"), expr(self._is_replaced), "left_anti")
            .drop("batch")
        )

    def _decisive(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self._keys]
        return max_per_key(changes, self._keys, ["batch", *value_columns])

    def _as_sql(self) -> str:
        return f"""
            WITH later AS ({self._changes.as_sql(self._changes.contents())})
            SELECT * EXCEPT (batch)
            FROM (SELECT *, 0 AS batch FROM ({super()._as_sql()}) UNION ALL SELECT * FROM later) AS held
            ANTI JOIN later ON {self._is_replaced}
        """


class TraceIndex(UpsertTable):
    """The lookup table from a trace id to its tracking id and request time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, schemas.TRACE_INDEX_SCHEMA, ["trace_id"])

    def has_bulk_rows(self) -> bool:
        """Return whether unmerged bulk-loaded rows exist. Their ids may repeat, so the next merge is a full rewrite."""
        contents = self._rows.contents()
        return bool(contents.batches or contents.adopted)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        self._rows.fold_when_due(one_row_per_trace)
        return super().append(df, label)

    def merge(self, updates_df: DataFrame, label: str | None = None) -> None:
        """Upsert a batch with one row per trace id, leaving the index deduplicated by trace id."""
        if self.has_bulk_rows():
            self.rewrite(
                lambda df: merge_trace_batches(df, updates_df.select(self.schema.names))
            )
        else:
            self.upsert(updates_df, label)

    def compact(self) -> None:
        self.rewrite(one_row_per_trace if self.has_bulk_rows() else lambda df: df)


class FeedbackTable(MergeOnReadTable):
    """Stores feedback. Rows are immutable, except that an unmatched row can be linked once.

    If two jobs link the same row, the first commit wins, so a link is final once it is visible. Unmatched rows are
    clustered within each date partition, which lets the linker skip the others using file statistics.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        links_schema = StructType(
            [*schemas.LINK_UPDATES_SCHEMA, StructField("label", schemas.STRING)]
        )
        super().__init__(
            spark,
            location,
            schemas.FEEDBACK_SCHEMA,
            links_schema,
            dated_by="ingested_at",
            sorted_by=["link_mode"],
        )

    def link(self, links: DataFrame, label: str | None = None) -> DataFrame:
        """Set the four link columns of unmatched rows. Expects one link per row and returns the stored links."""
        return self._change(links.withColumn("label", lit(label).cast("string"))).drop(
            "label"
        )

    def unmatched(
        self, since: Column | None = None, without_label: str | None = None
    ) -> DataFrame:
        """Return the key, trace id and tracking id of each unmatched row, ignoring links labelled `without_label`.

        If `since` is given, partitions before its date are pruned.
        """
        links = self._changes.read(self._changes.contents())
        if without_label:
            links = links.filter(~col("label").eqNullSafe(without_label))
        base_df = self._rows.read(self._rows.contents())
        if since is not None:
            base_df = base_df.filter(col("ingest_date") >= utc_date(since))
        return unmatched(base_df).join(
            links, list(schemas.FEEDBACK_KEY_COLUMNS), "left_anti"
        )

    def recent_links(self) -> DataFrame:
        """Return the links written since the last compaction, each with the `label` of its write."""
        return self._decisive(self._changes.read(self._changes.contents()))

    def payloads(self) -> DataFrame:
        """Return the rows without their link columns. Cheaper than `read` because it skips the change log join."""
        return self._stored(self._rows.contents()).drop(*schemas.LINK_FIELDS)

    def _applied(self, changes: Contents, base_df: DataFrame) -> DataFrame:
        if not changes.last_batch:
            return base_df
        links = self._changes.read(changes)
        links = self._decisive(links) if changes.last_batch > 1 else links
        links = links.select(
            *schemas.FEEDBACK_KEY_COLUMNS, struct(*schemas.LINK_FIELDS).alias("new")
        )
        return base_df.join(
            links, list(schemas.FEEDBACK_KEY_COLUMNS), "left"
        ).selectExpr(*link_merge_expressions())

    def _decisive(self, changes: DataFrame) -> DataFrame:
        links = changes.withColumn("earliness", -col("batch"))
        return max_per_key(
            links,
            schemas.FEEDBACK_KEY_COLUMNS,
            ["earliness", *schemas.LINK_FIELDS, "label"],
        ).drop("earliness")

    def _as_sql(self) -> str:
        key_columns = ", ".join(schemas.FEEDBACK_KEY_COLUMNS)
        return f"""
            WITH links AS (
                SELECT {key_columns}, min_by(struct({", ".join(schemas.LINK_FIELDS)}), batch) AS new
                FROM ({self._changes.as_sql(self._changes.contents())}) GROUP BY {key_columns}
            )
            SELECT {", ".join(link_merge_expressions())} FROM ({super()._as_sql()}) LEFT JOIN links USING ({key_columns})
        """


class OutcomeTable(Table):
    """Stores the outcome of each request."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(
            spark, location, schemas.OUTCOMES_SCHEMA, dated_by="received_at"
        )
