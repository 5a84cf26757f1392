"""Writes into partitioned catalog tables.

Single partitions are written with a full static ``PARTITION (...)`` clause,
which replaces (or appends to) exactly that partition and registers it even
when the input is empty.  Many partitions at once are written in one job with
dynamic partition overwrite, which the tables created by
:func:`tablemart.operators.catalog.create_table` enable as a table option, so
the caller's session settings are never touched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemart.functions.escapes import escape_text, unescape_text
from tablemart.functions.specs import InvalidPartitionSpec, parse_spec, render_spec, spec_predicate
from tablemart.operators.catalog import (
    CatalogError,
    _describe_extended,
    data_columns,
    overwrite_with_nothing,
    partition_columns,
    qualified,
    quote_ident,
    table_storage,
    table_type,
)


def _text_as(spark: SparkSession, database: str, table: str, df: DataFrame, form: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``form`` applied to text in data columns of a text table, whose
    files hold line breaks and field ends in an escaped form."""
    if table_storage(spark, database, table) != "textfile":
        return df
    keys = partition_columns(spark, database, table)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in keys]
    return df.withColumns({c: form(F.col(quote_ident(c))) for c in text})


def _source_select(spark: SparkSession, database: str, table: str, df: DataFrame) -> DataFrame:
    cols = data_columns(spark, database, table)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise CatalogError(f"input lacks data columns {missing} of {database}.{table}")
    return _text_as(spark, database, table, df.select(*cols), escape_text)


def validate_spec(spark: SparkSession, database: str, table: str, spec: str | Mapping) -> dict[str, int]:
    """Check a spec against the table's partition columns; return typed values."""
    keys = partition_columns(spark, database, table)
    if not keys:
        raise InvalidPartitionSpec(f"{database}.{table} is not partitioned")
    return parse_spec(spec, keys)


def write_partition(
    spark: SparkSession, database: str, table: str, spec: str | Mapping, df: DataFrame, overwrite: bool
) -> dict[str, int]:
    """Append to, or replace, exactly one partition; other partitions keep
    their files.  Partition values come from the spec, never from the rows."""
    values = validate_spec(spark, database, table, spec)
    src = _source_select(spark, database, table, df)
    verb = "OVERWRITE" if overwrite else "INTO"
    cols = ", ".join(f"`{c}`" for c in src.columns)
    spark.sql(
        f"INSERT {verb} TABLE {qualified(database, table)} PARTITION ({render_spec(values)}) "
        f"SELECT {cols} FROM {{src}}",
        src=src,
    )
    return values


def insert_overwrite_partition(spark: SparkSession, database: str, table: str, spec, df: DataFrame) -> dict[str, int]:
    return write_partition(spark, database, table, spec, df, overwrite=True)


def append_partition(spark: SparkSession, database: str, table: str, spec, df: DataFrame) -> dict[str, int]:
    return write_partition(spark, database, table, spec, df, overwrite=False)


def partition_rows(spark: SparkSession, database: str, table: str, values: Mapping[str, int]) -> DataFrame:
    """Rows of one partition; the scan reads only that partition's folder."""
    return table_rows(spark, database, table).where(spec_predicate(values))


def partition_row_count(spark: SparkSession, database: str, table: str, values: Mapping[str, int]) -> int:
    return partition_rows(spark, database, table, values).count()


def load_partition(
    spark: SparkSession,
    database: str,
    table: str,
    spec: str | Mapping,
    source: DataFrame,
    overwrite: bool = False,
) -> int:
    """Load staged rows into one partition and return its row count after.

    The staged data is read, never moved or deleted.  An invalid spec raises
    before anything is written.  Rows that replace a partition are counted as
    they are written; after an append the partition is counted.
    """
    written = Observation()
    counted = source.observe(written, F.count(F.lit(1)).alias("rows"))
    values = write_partition(spark, database, table, spec, counted, overwrite)
    return written.get["rows"] if overwrite else partition_row_count(spark, database, table, values)


def load_partition_file(
    spark: SparkSession,
    database: str,
    table: str,
    spec: str | Mapping,
    path: str,
    fmt: str = "csv",
    overwrite: bool = False,
    options: Mapping[str, str] | None = None,
) -> int:
    """Parse a staged file with the table's data columns, then load it.

    The file holds no partition columns; CSV files have no header.
    """
    from tablemart.operators.catalog import parse_columns

    values = validate_spec(spark, database, table, spec)
    cols = [c for c in spark.catalog.listColumns(qualified(database, table)) if not c.isPartition]
    schema = parse_columns(spark, ", ".join(f"`{c.name}` {c.dataType}" for c in cols))
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(header="false", escape='"', **(options or {}))
    elif options:
        reader = reader.options(**options)
    return load_partition(spark, database, table, values, reader.load(path), overwrite)


def _dynamic_enabled(spark: SparkSession, database: str, table: str) -> bool:
    props = _describe_extended(spark, database, table).get("Storage Properties", "")
    return "partitionOverwriteMode=dynamic" in props.replace(" ", "")


def overwrite_partitions(spark: SparkSession, database: str, table: str, df: DataFrame) -> None:
    """Replace every partition present in ``df`` with its rows, in one job;
    partitions absent from ``df`` stay as they are."""
    if not _dynamic_enabled(spark, database, table):
        raise CatalogError(
            f"{database}.{table} does not enable dynamic partition overwrite; "
            "create it with tablemart.operators.catalog.create_table"
        )
    cols = data_columns(spark, database, table) + partition_columns(spark, database, table)
    src = _text_as(spark, database, table, df.select(*cols), escape_text)
    src = src.hint("rebalance", *partition_columns(spark, database, table))
    src.write.insertInto(qualified(database, table), overwrite=True)


def append_rows(spark: SparkSession, database: str, table: str, df: DataFrame) -> None:
    """Append rows, each into the partition its own columns name."""
    cols = data_columns(spark, database, table) + partition_columns(spark, database, table)
    src = _text_as(spark, database, table, df.select(*cols), escape_text)
    src = src.hint("rebalance", *partition_columns(spark, database, table))
    src.write.insertInto(qualified(database, table), overwrite=False)


def add_partitions(spark: SparkSession, database: str, table: str, specs: list[Mapping[str, int]]) -> None:
    """Register (empty) partitions that do not exist yet."""
    if not specs:
        return
    clauses = " ".join(f"PARTITION ({render_spec(s)})" for s in specs)
    spark.sql(f"ALTER TABLE {qualified(database, table)} ADD IF NOT EXISTS {clauses}")


def empty_partitions(spark: SparkSession, database: str, table: str, specs: list[Mapping[str, int | None]]) -> None:
    """Remove all rows of some partitions, which stay registered.

    A managed table loses the files with the partitions, so dropping them all
    and adding them again takes two catalog calls and no job.  An external
    table would keep the files; there each partition is overwritten.
    """
    if not specs:
        return
    name = qualified(database, table)
    clauses = ["PARTITION (" + ", ".join(f"{quote_ident(k)} = {'NULL' if v is None else int(v)}" for k, v in s.items()) + ")" for s in specs]
    if table_type(spark, database, table) == "MANAGED":
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(clauses)}")
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
        return
    folders = ["/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else int(v)}" for k, v in s.items()) for s in specs]
    overwrite_with_nothing(spark, database, table, folders)


def table_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of a table.  SQL on a text table sees its text as stored, with
    escapes in place of line breaks and backslashes; here it is as written."""
    return _text_as(spark, database, table, spark.table(qualified(database, table)), unescape_text)


def partition_counts(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Registered partitions with their current row counts (0 when empty)."""
    from tablemart.operators.catalog import show_partitions

    keys = partition_columns(spark, database, table)
    listing = show_partitions(spark, database, table)
    label = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])
    counts = table_rows(spark, database, table).groupBy(label.alias("partition")).agg(F.count(F.lit(1)).alias("row_count"))
    return listing.join(counts, "partition", "left").select(
        "partition", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
