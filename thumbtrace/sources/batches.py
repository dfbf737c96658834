"""A plain, partitioned Parquet dataset that is appended to in batches and periodically compacted.

    batches/batch=<n>                                rows appended by one write
    folds/fold=<k>/through=<n>/ingest_date=<date>    all rows for that date as of batch n, written by compaction k

A "fold" is a compaction. The current data is the latest compacted partition for each date, plus the batches appended
since the last compaction. Writes are staged and then committed by an atomic rename. Batches are numbered in commit
order.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, LongType, StructField, StructType

from thumbtrace.functions.times import utc_date
from thumbtrace.sources.filesystem import StoragePath
from thumbtrace.sources.inputs import (
    create_empty_df,
    build_empty_query,
    read_files,
    read_input,
)
from thumbtrace.sources.scratch import CODEC, Scratch

# Writers compact once this many batches accumulate, which limits how many a reader has to open.
FOLD_EVERY = 16

_COMPACTED_GLOB = "folds/fold=*/through=*/[a-z]*"
_UNDATED = "all"
_NULL_DATE = "ingest_date=__HIVE_DEFAULT_PARTITION__"


class Contents(NamedTuple):
    """A snapshot of the store's data directories. `folded` maps each partition name to its compacted directory."""

    folds: int
    through: int
    adopted: str | None
    folded: dict[str, str]
    batches: dict[int, str]

    @property
    def last_batch(self) -> int:
        return self.through + len(self.batches)

    @property
    def unfolded(self) -> "Contents":
        return self._replace(folded={})


class BatchStore:
    """A Parquet store. If `dated_by` is set, compacted data is partitioned by its UTC date and sorted by `sorted_by`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        dated_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._root = StoragePath(spark, location)
        self.schema = schema
        self._dated_by = dated_by
        self._sorted_by = sorted_by

    def contents(self) -> Contents:
        """Return the current snapshot. Batches that have already been compacted are not listed."""
        version = 0
        compacted_through = 0
        compacted = {}
        batches = {}
        for path in self._root.find(_COMPACTED_GLOB):
            _, *segments, partition = path.split("/")
            version, compacted_through = (
                int(segment.partition("=")[2]) for segment in segments
            )
            compacted[partition] = path
        while (
            self._root
            / (
                batch_dir := _batch_path(
                    batch_no := compacted_through + len(batches) + 1
                )
            )
        ).exists():
            batches[batch_no] = batch_dir
        return Contents(
            version,
            compacted_through,
            None if version else self._adopted(),
            compacted,
            batches,
        )

    def read(self, snapshot: Contents) -> DataFrame:
        """Read a snapshot, adding `ingest_date` for partition pruning and the `batch` number.

        For compacted rows, `batch` is the number of the last compacted batch.
        """
        dfs = []
        if snapshot.adopted:
            dfs.append(read_files(self._spark, snapshot.adopted, self.schema))
        if snapshot.folded:
            dfs.append(
                self._scan(
                    "folds",
                    snapshot.folded.values(),
                    StructField("ingest_date", DateType()),
                )
            )
        if snapshot.batches:
            dfs.append(
                self._scan(
                    "batches",
                    snapshot.batches.values(),
                    StructField("batch", LongType()),
                )
            )
        defaults = {
            "ingest_date": self._date(),
            "batch": lit(snapshot.through).cast("long"),
        }

        def add_missing_columns(df: DataFrame) -> DataFrame:
            missing = {
                name: value
                for name, value in defaults.items()
                if name not in df.columns
            }
            return df.withColumns(missing).selectExpr(*self.schema.names, *defaults)

        return reduce(
            DataFrame.union,
            map(
                add_missing_columns, dfs or [create_empty_df(self._spark, self.schema)]
            ),
        )

    def as_sql(self, snapshot: Contents) -> str:
        """Build a standalone Spark SQL query that returns the snapshot's rows with their `batch` number."""
        root = self._root.absolute()
        sources = {
            f"{root}/{directory}": batch_no
            for batch_no, directory in snapshot.batches.items()
        }
        if any(
            (self._root / directory).find("*.parquet")
            for directory in snapshot.folded.values()
        ):
            sources[f"{root}/{{{','.join(snapshot.folded.values())}}}"] = (
                snapshot.through
            )
        if snapshot.adopted:
            sources[snapshot.adopted] = snapshot.through
        columns = ", ".join(
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        selects = (
            f"SELECT {columns}, {batch_no} FROM parquet.`{path}`"
            for path, batch_no in sources.items()
        )
        return " UNION ALL ".join(
            [f"SELECT *, 0 AS batch FROM ({build_empty_query(self.schema)})", *selects]
        )

    def adopt(self, source: str) -> None:
        """Register existing Parquet files as the initial data. They are read in place until the first compaction."""
        if self._adopted() or self.contents().folds:
            raise FileExistsError(f"{self._root} has its first rows already")
        read_input(self._spark, source, self.schema)
        (self._root / "_adopted").write_text(
            StoragePath(self._spark, source).absolute()
        )

    def written(self, label: str) -> DataFrame | None:
        """Return the latest batch if it has this label, otherwise None. Used to detect a replayed micro-batch."""
        path = self._root / _batch_path(self.contents().last_batch)
        return (
            self._spark.read.schema(self.schema).parquet(str(path))
            if (path / f"_{label}").exists()
            else None
        )

    def add(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append a batch and return it as stored. The write is skipped if the latest batch already has this label."""
        if label and (existing_batch := self.written(label)) is not None:
            return existing_batch
        with Scratch(self._spark, f"{self._root}/batches/_unfinished") as scratch:
            staging_dir = StoragePath(self._spark, scratch.path("_batch"))
            self._conformed(rows).write.parquet(str(staging_dir), compression=CODEC)
            if label:
                (staging_dir / f"_{label}").write_text("")
            batch_no = self.contents().last_batch + 1
            while not staging_dir.move_to(self._root / _batch_path(batch_no)):
                batch_no += 1
        return self._spark.read.schema(self.schema).parquet(
            f"{self._root}/{_batch_path(batch_no)}"
        )

    def reached_by(self, snapshot: Contents, rows: DataFrame | None = None) -> Contents:
        """Prune a snapshot to what compaction must rewrite: its batches, and the partitions they or `rows` affect."""
        if not (self._dated_by and snapshot.folded):
            return snapshot
        dates = self.read(snapshot.unfolded).select("ingest_date")
        dates = dates if rows is None else dates.union(rows.select(self._date()))
        affected = {
            _NULL_DATE,
            *(f"ingest_date={date}" for (date,) in dates.distinct().collect()),
        }
        return snapshot._replace(
            folded={
                name: path for name, path in snapshot.folded.items() if name in affected
            }
        )

    @contextmanager
    def folding(self, snapshot: Contents, rows: DataFrame) -> Iterator[None]:
        """Stage `rows` and commit them in place of the snapshot on successful exit. Later batches are preserved."""
        with Scratch(
            self._spark, str(self._next_fold(snapshot, "_unfinished/"))
        ) as scratch:
            staging_dir = StoragePath(self._spark, scratch.path("_fold"))
            output_dir = staging_dir / f"through={snapshot.last_batch}"
            output_dir.make_folder()
            if self._dated_by:
                df = (
                    self._conformed(rows)
                    .withColumn("ingest_date", self._date())
                    .hint("rebalance", "ingest_date")
                )
                writer = df.sortWithinPartitions(
                    "ingest_date", *self._sorted_by
                ).write.partitionBy("ingest_date")
                writer.parquet(str(output_dir), mode="append", compression=CODEC)
                # A partition that is now empty still needs a directory, or its previous version would remain visible.
                for partition in {_NULL_DATE, *snapshot.folded}:
                    (output_dir / partition).make_folder()
            else:
                self._conformed(rows).write.parquet(
                    str(output_dir / _UNDATED), compression=CODEC
                )
            yield
            if not staging_dir.move_to(self._next_fold(snapshot)):
                raise FileExistsError(
                    f"two jobs rewrote {self._root} at once and the other won; run this one again"
                )

    def fold(self, snapshot: Contents, rows: DataFrame) -> None:
        """Commit a compaction that replaces the snapshot's data with `rows`."""
        with self.folding(snapshot, rows):
            pass

    def fold_when_due(
        self, reduce_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact once `FOLD_EVERY` batches have accumulated, unless a purge or another compaction is in progress."""
        snapshot = self.contents()
        if len(snapshot.batches) >= FOLD_EVERY and not self._next_fold(
            snapshot, "_unfinished/"
        ).find("*"):
            affected = self.reached_by(snapshot)
            with suppress(FileExistsError):
                self.fold(affected, reduce_rows(self.read(affected)))

    def superseded(self) -> list[str]:
        """List the paths whose data has been superseded by a compaction."""
        snapshot = self.contents()
        seed_path = self._adopted()
        live_paths = set(snapshot.folded.values())
        live_compactions = {path.rsplit("/", 2)[0] for path in live_paths}
        stale = {
            batch
            for batch in self._root.find("batches/batch=*")
            if batch <= _batch_path(snapshot.through)
        }
        for path in set(self._root.find(_COMPACTED_GLOB)) - live_paths:
            if (compaction_dir := path.rsplit("/", 2)[0]) <= max(
                live_compactions, default=""
            ):
                stale.add(
                    path if compaction_dir in live_compactions else compaction_dir
                )
        return [seed_path] * bool(seed_path and snapshot.folds) + [
            f"{self._root}/{path}" for path in sorted(stale)
        ]

    def _next_fold(self, snapshot: Contents, prefix: str = "") -> StoragePath:
        return self._root / f"folds/{prefix}fold={snapshot.folds + 1:010d}"

    def _adopted(self) -> str | None:
        pointer = self._root / "_adopted"
        return pointer.read_text() if pointer.exists() else None

    def _date(self) -> Column:
        return utc_date(self._dated_by) if self._dated_by else lit(None).cast("date")

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.schema.names).to(self.schema)

    def _scan(
        self, base: str, paths: Sequence[str], partition_field: StructField
    ) -> DataFrame:
        reader = self._spark.read.schema(StructType([*self.schema, partition_field]))
        return reader.option("basePath", f"{self._root}/{base}").parquet(
            *(f"{self._root}/{path}" for path in paths)
        )


def _batch_path(batch_no: int) -> str:
    return f"batches/batch={batch_no:010d}"
