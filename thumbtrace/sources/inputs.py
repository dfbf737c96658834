"""Readers for read-only inputs produced by upstream systems."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    input_file_name,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import AtomicType, StructField, StructType

from thumbtrace.operators.traces import TRACKING_ID_SOURCES
from thumbtrace.schemas import STRING, TRACES_SCHEMA
from thumbtrace.sources.filesystem import StoragePath

# Maximum output partitions per input partition, so that a few megabytes do not become thousands of small files.
_MAX_REPARTITION_FACTOR = 8


def read_input(
    spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read the files under a path, or a catalog table if `source` has no slash. Raises if a column is missing."""
    _require_columns(spark, source, schema, fmt)
    return (
        read_files(spark, source, schema, fmt)
        if _is_path(source)
        else spark.read.table(source).to(schema)
    )


def read_traces(spark: SparkSession, source: str) -> DataFrame:
    """Read a trace log with any supported schema. Handles schema evolution and logs that have no files yet."""
    return (
        read_files(spark, source, _infer_trace_schema(spark, source))
        if _is_path(source)
        else spark.read.table(source)
    )


def read_files(
    spark: SparkSession,
    source: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read all files under a path, using partition discovery for `column=value` directories, else recursive lookup."""
    is_partitioned = bool(StoragePath(spark, source).find("*=*"))
    df = spark.read.load(
        source, format=fmt, schema=schema, recursiveFileLookup=not is_partitioned
    )
    return df.select(schema.names) if schema and is_partitioned else df


def stream_input(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory or catalog table as a stream. Rewritten or expired rows do not fail the query."""
    _require_columns(spark, source, schema, fmt)
    return _read_stream(spark, source, schema, fmt, files_per_batch)


def stream_traces(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a trace log as a stream, with the same schema handling as `read_traces`."""
    return _read_stream(
        spark, source, _infer_trace_schema(spark, source), "parquet", files_per_batch
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input of a few medium-sized files to increase parallelism before expensive per-row work.

    A Parquet row group is read by a single task, so such an input can leave most cores idle. A tiny input is not worth
    the shuffle, and a large one already has enough partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if 1 < num_partitions <= num_cores and 0 < len(df.inputFiles()) < num_partitions:
        return df.repartition(min(num_cores, num_partitions * _MAX_REPARTITION_FACTOR))
    return df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return spark.sql(build_empty_query(schema))


def build_empty_query(schema: StructType) -> str:
    """Build the SQL query used by `create_empty_df`."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return f"SELECT {', '.join(columns)} WHERE false"


def _is_path(source: str) -> bool:
    return "/" in source


def _read_stored_schema(spark: SparkSession, source: str) -> StructType | None:
    """Return the schema of a catalog table, or of one Parquet file plus partition columns. None if no files exist."""
    # Spark would detect this too, but it logs a misleading stack trace, and an empty input directory is not an error.
    if _is_path(source) and StoragePath(spark, source).is_empty_folder():
        return None
    try:
        return (
            read_files(spark, source) if _is_path(source) else spark.read.table(source)
        ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _require_columns(
    spark: SparkSession, source: str, schema: StructType, fmt: str
) -> None:
    """Raise on missing columns. Spark would fill them with nulls, and a later rewrite would make the loss permanent."""
    stored_schema = _read_stored_schema(spark, source) if fmt == "parquet" else None
    if stored_schema and (
        missing := [name for name in schema.names if name not in stored_schema.names]
    ):
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def _infer_trace_schema(spark: SparkSession, source: str) -> StructType:
    """Infer the schema from one file and add every tracking id source column, since other files may use them."""
    fields = {
        field.name: field
        for field in _read_stored_schema(spark, source) or TRACES_SCHEMA
    }
    string_fields = {
        field.name: field
        for field in TRACES_SCHEMA
        if field.dataType == STRING and field.name in fields
    }
    tracking_id_fields = {
        name: fields.get(name, TRACES_SCHEMA[name]) for name in TRACKING_ID_SOURCES
    }
    return StructType(list((fields | tracking_id_fields | string_fields).values()))


def _read_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fmt: str,
    files_per_batch: int | None,
) -> DataFrame:
    # With the default `maxFileAge`, Spark would skip a file that arrives more than a week after it was written.
    reader = spark.readStream.options(ignoreMissingFiles=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_path(source):
        return reader.options(ignoreChanges=True, ignoreDeletes=True).table(source)
    # A stream resolves its partition columns at startup, when no partition directory may exist yet, so parse the
    # partition values from each file's path instead.
    fs, root = StoragePath(spark, source).hadoop()
    # Spark does not push filters down through `input_file_name`. If it did, planning cost would double per column.
    path = input_file_name()
    root_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{fs.makeQualified(root).depth()}}}"
    relative_path = when(path.contains("="), regexp_replace(path, root_pattern, ""))
    df = reader.load(source, format=fmt, schema=schema, recursiveFileLookup=True)
    return df.select(
        *(_coalesce_with_partition_value(field, relative_path) for field in schema)
    )


def _coalesce_with_partition_value(field: StructField, relative_path: Column) -> Column:
    if not isinstance(field.dataType, AtomicType):
        return col(field.name)
    encoded = regexp_extract_all(
        relative_path, lit(f"/{field.name}=(?!__HIVE_DEFAULT_PARTITION__/)([^/]+)/")
    )
    # The value is percent-encoded twice: for the directory name and for the file URI. A plus sign is literal in both.
    decoded = url_decode(url_decode(replace(get(encoded, 0), lit("+"), lit("%252B"))))
    return coalesce(field.name, decoded.cast(field.dataType)).alias(field.name)
