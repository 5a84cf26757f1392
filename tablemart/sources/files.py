"""File datasets: typed reads and replace/append writes.

Readers always take a schema, so no job pays for (or depends on) inference.
When the schema contains a dataset's partition columns, their types come from
the schema and their values from the ``key=value`` folder names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options under which every string survives a write and read unchanged,
# line breaks included: NULL is written as an unquoted empty field and '' as a quoted one (""),
# quotes are doubled, and leading or trailing spaces are kept.
CSV_ROUND_TRIP_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}
# On read, the parser reports an unquoted empty field as the null marker and a
# quoted empty field as ''.  A marker that never occurs in text keeps the two
# apart: the first becomes NULL, the second stays ''.
CSV_READ_NULL_MARKER = "\u0000"

SAVE_MODES = {"overwrite", "append", "error", "errorifexists", "ignore"}


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table_files(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` of a data folder with its declared
    schema (:data:`tablemart.schemas.INPUT_TABLES`), or ``schema`` if given."""
    from tablemart.schemas import INPUT_TABLES

    declared = schema or INPUT_TABLES.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    header: bool = True,
    mode: str = "PERMISSIVE",
    options: dict | None = None,
) -> DataFrame:
    """Headed CSV with a declared, positional schema and no inference.

    PERMISSIVE mode keeps every line: bad fields become NULL, short rows are
    padded and extra fields dropped.  A quoted field may hold line breaks, so a
    file is read by one task; :func:`land_csv` limits the size of files.
    """
    opts = {
        "multiLine": "true",
        **CSV_ROUND_TRIP_OPTIONS,
        "nullValue": CSV_READ_NULL_MARKER,
        "header": str(header).lower(),
        "mode": mode,
        **(options or {}),
    }
    return spark.read.schema(schema).options(**opts).csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str, base_path: str | None = None) -> DataFrame:
    """JSON lines with a declared schema; partition columns from folder names."""
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.json(path)


def _check_mode(mode: str) -> str:
    m = mode.lower().replace("-", "").replace("_", "")
    if m == "errorifexists":
        m = "error"
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    return m


def cluster_for_write(df: DataFrame, partition_by: Sequence[str], cluster: str | None) -> DataFrame:
    """Arrange rows for a (partitioned) write; see :func:`write_files`."""
    cols = list(partition_by)
    if cluster == "repartition" and cols:
        return df.repartition(*cols)
    if cluster == "rebalance":
        return df.hint("rebalance", *cols) if cols else df.hint("rebalance")
    if cluster not in (None, "none", "repartition", "rebalance"):
        raise ValueError(f"unknown cluster strategy {cluster!r}")
    return df


def write_files(
    df: DataFrame,
    path: str,
    fmt: str = "json",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    cluster: str | None = None,
    max_records_per_file: int | None = None,
    options: dict | None = None,
) -> str:
    """Write a dataset and return its path.

    ``cluster`` decides how rows reach the writer tasks before a partitioned
    write: ``"repartition"`` hashes on the partition columns (one task per
    folder, few files), ``"rebalance"`` lets adaptive execution split large
    folders across tasks (safe with skewed keys), ``None`` keeps the current
    layout.  An overwrite replaces the whole output: the writer is set to
    static partition overwrite, so folders from an earlier run disappear.
    """
    m = _check_mode(mode)
    cols = list(partition_by)
    df = cluster_for_write(df, cols, cluster)
    w = df.write.mode(m).format(fmt)
    if m == "overwrite":
        w = w.option("partitionOverwriteMode", "static")
    if cols:
        w = w.partitionBy(*cols)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if options:
        w = w.options(**options)
    w.save(path)
    return path


def finished_write(spark: SparkSession, pattern: str) -> str | None:
    """A folder that matches the pattern and whose write is complete, if any."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return min((f.getPath().getParent().toString() for f in found or []), default=None)


def land_csv(df: DataFrame, path: str, mode: str = "error", max_records_per_file: int = 1_000_000) -> str:
    """Land rows as a headed CSV dataset (one header line per file).

    ``mode="error"`` refuses an existing folder and leaves it unchanged;
    ``"overwrite"`` replaces it.
    """
    options = {**CSV_ROUND_TRIP_OPTIONS, "header": "true"}
    return write_files(df, path, fmt="csv", mode=mode, max_records_per_file=max_records_per_file, options=options)


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """Rows given as literals, coerced to the declared column types.

    Values are matched by position; each is cast to its column's type (so an
    integer literal lands in a DOUBLE column), as ``INSERT ... VALUES`` does.
    A value that its column can't hold is an error, whatever the session's
    settings.
    """
    from pyspark.sql import functions as F

    target = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    names = target.fieldNames()
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    text_rows = [tuple(None if v is None else str(v) for v in r) for r in rows]
    df = spark.createDataFrame(text_rows, as_text)

    def typed(f: T.StructField) -> Column:
        value = F.col(f.name).try_cast(f.dataType)
        unfit = F.raise_error(F.concat(F.lit(f"no {f.dataType.simpleString()} for column {f.name}: "), F.col(f.name)))
        return F.when(F.col(f.name).isNotNull() & value.isNull(), unfit.cast(f.dataType)).otherwise(value).alias(f.name)

    return df.select(*[typed(f) for f in target.fields])
