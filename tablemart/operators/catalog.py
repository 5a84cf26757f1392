"""Catalog operations: databases, partitioned tables, external tables,
partition discovery and listings.

Tables are Spark data source tables (``USING parquet|orc|csv|json``), so no
Hive support is needed.  Identifiers are always back-quoted and literals
escaped; nothing from the caller is pasted into SQL unquoted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hive's default text layout: fields separated by Ctrl-A, NULL written as \N,
# no quoting; tablemart.functions.escapes has what text can't hold.  An empty string is written as an empty field and reads back NULL.
TEXTFILE_OPTIONS = {
    "sep": "\u0001",
    "nullValue": "\\N",
    "quote": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
}

STORAGE_PROVIDERS = {"parquet": "parquet", "orc": "orc", "textfile": "csv", "json": "json"}
PROVIDER_STORAGE = {"parquet": "parquet", "orc": "orc", "csv": "textfile", "json": "json"}

# Tables made here replace only the partitions an overwrite writes to.
DYNAMIC_OVERWRITE_OPTION = {"partitionOverwriteMode": "dynamic"}


class CatalogError(RuntimeError):
    """A catalog request that cannot be carried out."""


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def parse_columns(spark: SparkSession, columns: str | T.StructType) -> T.StructType:
    """Parse a DDL column list (``name TYPE, ...``) with Spark's own parser.

    Commas inside type brackets do not separate columns and names may be
    back-quoted.  Raises on an unknown type, and on text that is a type but no
    column list, such as ``bigint`` or ``struct<a:int>``.
    """
    if isinstance(columns, T.StructType):
        return columns
    if not columns or not columns.strip():
        return T.StructType([])
    parsed = spark.sparkContext._jvm.org.apache.spark.sql.types.StructType.fromDDL(columns)
    return T.StructType.fromJson(json.loads(parsed.json()))


def _has_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder exists and holds anything, on any file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and len(fs.listStatus(folder)) > 0


def _options_sql(options: Mapping[str, str]) -> str:
    if not options:
        return ""
    body = ", ".join(f"{quote_literal(k)} = {quote_literal(v)}" for k, v in options.items())
    return f"OPTIONS ({body})"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION {quote_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}{loc}")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(qualified(database, table))


def overwrite_with_nothing(spark: SparkSession, database: str, table: str, folders: Sequence[str]) -> None:
    """Overwrite folders of a table, named as its partition listing names
    them, with no rows.  This also reaches partitions whose value is NULL,
    which no ``INSERT`` into a typed partition can name."""
    place, schema = table_location(spark, database, table), "value INT, part INT"
    for folder in folders:
        # An empty partitioned write leaves no data file, whatever the format.
        none = spark.createDataFrame([], schema).write.partitionBy("part").option("partitionOverwriteMode", "static")
        none.parquet(f"{place}/{folder}".rstrip("/"), mode="overwrite")
    spark.catalog.refreshTable(qualified(database, table))


def drop_table(spark: SparkSession, database: str, table: str, purge_data: bool = False) -> None:
    """Drop a table if present.

    A managed table's files go with it.  An external table keeps its files,
    unless ``purge_data``: then every partition on storage, registered or not,
    (or the whole table, when unpartitioned) is first overwritten with no rows.
    """
    name = qualified(database, table)
    if not table_exists(spark, database, table):
        return
    external = table_type(spark, database, table) == "EXTERNAL"
    if purge_data and external and _has_files(spark, table_location(spark, database, table)):
        if partition_columns(spark, database, table):
            recover_partitions(spark, database, table)
            overwrite_with_nothing(spark, database, table, [r.partition for r in show_partitions(spark, database, table).collect()])
        else:
            overwrite_with_nothing(spark, database, table, [""])
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_tables(spark: SparkSession, database: str, fresh: Mapping[str, str], purge_data: bool = False) -> None:
    """Give complete new tables the names of the tables that they replace:
    ``fresh`` maps each name to the table that gets it.

    Earlier tables are only renamed until all new ones have their names, and
    dropped then as :func:`drop_table` does.  If a step fails, every table gets
    back the name it had.
    """
    aside, renamed = uuid.uuid4().hex[:12], []

    def rename(table: str, new: str) -> None:
        spark.sql(f"ALTER TABLE {qualified(database, table)} RENAME TO {qualified(database, new)}")

    replaced = [t for t in fresh if table_exists(spark, database, t)]
    try:
        for table, new in fresh.items():
            for step in [(table, f"{table}_{aside}")] * (table in replaced) + [(new, table)]:
                rename(*step)
                renamed.append(step)
    except Exception:
        for table, new in reversed(renamed):
            rename(new, table)
        raise
    for table in replaced:
        drop_table(spark, database, f"{table}_{aside}", purge_data)


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns: str | T.StructType,
    partition_by: str | T.StructType | Sequence[str] = (),
    storage: str | None = "parquet",
    location: str | None = None,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    if_exists: str = "replace",
) -> str:
    """Create a (partitioned) table and return its qualified name.

    ``columns`` and ``partition_by`` are DDL lists or schemas; partition
    columns may also be names of data columns.  ``storage`` is parquet
    (default when NULL), orc, textfile or json.  ``if_exists``: ``replace``
    drops an earlier table with its data first, ``keep`` leaves an existing
    table and its rows alone, ``error`` raises.  A ``location`` makes the
    table external; a folder with files that the replaced table did not own is
    refused and left unchanged.  Without a location, files that something else
    left at the default place are not touched either: the table then gets a
    new folder beside them, so it always starts empty.
    """
    store = (storage or "parquet").strip().lower()
    if store not in STORAGE_PROVIDERS:
        raise CatalogError(f"unsupported storage {storage!r}")
    data = parse_columns(spark, columns)
    if isinstance(partition_by, (str, T.StructType)):
        parts = parse_columns(spark, partition_by)
    else:
        by_name = {f.name.lower(): f for f in data.fields}
        parts = T.StructType([by_name.pop(c.lower()) for c in partition_by])
        data = T.StructType([f for f in data.fields if f.name.lower() in by_name])
    names = [f.name.lower() for f in data.fields + parts.fields]
    if len(set(names)) != len(names):
        raise CatalogError(f"column names repeat: {names}")
    if not data.fields:
        raise CatalogError("a table needs at least one data column")
    create_database(spark, database)
    name = qualified(database, table)
    exists = table_exists(spark, database, table)
    if exists and if_exists == "keep":
        return name
    if exists and if_exists == "error":
        raise CatalogError(f"table {database}.{table} exists")
    replaced = _describe_extended(spark, database, table).get("Location") if exists else None
    if exists:
        drop_table(spark, database, table, purge_data=True)
    if location:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        if _has_files(spark, location) and not (replaced and folder(replaced).toUri().getPath() == folder(location).toUri().getPath()):
            raise CatalogError(f"{location} holds files of something else than {database}.{table}")
    else:
        default = f"{database_location(spark, database)}/{table.lower()}"
        if _has_files(spark, default):
            location = f"{default}-{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in data.fields + parts.fields)
    options = dict(TEXTFILE_OPTIONS) if store == "textfile" else {}
    if parts.fields:
        options.update(DYNAMIC_OVERWRITE_OPTION)
    sql = [f"CREATE TABLE {name} ({cols}) USING {STORAGE_PROVIDERS[store]}", _options_sql(options)]
    if parts.fields:
        sql.append("PARTITIONED BY (" + ", ".join(quote_ident(f.name) for f in parts.fields) + ")")
    if location:
        sql.append(f"LOCATION {quote_literal(location)}")
    if comment is not None:
        sql.append(f"COMMENT {quote_literal(comment)}")
    if properties:
        body = ", ".join(f"{quote_literal(k)} = {quote_literal(str(v))}" for k, v in properties.items())
        sql.append(f"TBLPROPERTIES ({body})")
    spark.sql(" ".join(s for s in sql if s))
    return name


def register_external(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType | str,
    location: str,
    partition_by: Sequence[str] = (),
    fmt: str = "json",
    recover: bool = True,
) -> str:
    """Name an existing folder as an external table, without copying it.

    An earlier definition is dropped first (its files stay).  For a
    partitioned folder the ``key=value`` directories are discovered, so every
    written row is readable right away.
    """
    create_database(spark, database)
    name = qualified(database, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    sch = parse_columns(spark, schema)
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in sch.fields)
    sql = f"CREATE TABLE {name} ({cols}) USING {fmt}"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in partition_by) + ")"
    sql += f" LOCATION {quote_literal(location)}"
    spark.sql(sql)
    if partition_by and recover:
        recover_partitions(spark, database, table)
    return name


def recover_partitions(spark: SparkSession, database: str, table: str) -> None:
    """Add partition folders found on storage, then refresh the file listing.

    This lists all folders of the table, to find those that others have added.
    Rows appended by :func:`tablemart.operators.partitions.append_rows` need no
    recovery: that write registers the partitions it adds, and lists no others.
    """
    spark.catalog.recoverPartitions(f"{database}.{table}")
    spark.catalog.refreshTable(f"{database}.{table}")


def table_type(spark: SparkSession, database: str, table: str) -> str:
    return spark.catalog.getTable(f"{database}.{table}").tableType


def _describe_extended(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect()
    out: dict[str, str] = {}
    detail = False
    for r in rows:
        if r.col_name == "# Detailed Table Information":
            detail = True
            continue
        if detail and r.col_name:
            out[r.col_name] = r.data_type
    return out


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Folder that holds the table's files."""
    return _describe_extended(spark, database, table)["Location"].rstrip("/")


def database_location(spark: SparkSession, database: str) -> str:
    """Folder for tables of the database that name none."""
    return spark.catalog.getDatabase(quote_ident(database)).locationUri.rstrip("/")


def table_storage(spark: SparkSession, database: str, table: str) -> str:
    provider = _describe_extended(spark, database, table).get("Provider", "").lower()
    return PROVIDER_STORAGE.get(provider, provider)


def table_properties(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()
    return {r.key: r.value for r in rows}


def partition_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(qualified(database, table)) if c.isPartition]


def data_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(qualified(database, table)) if not c.isPartition]


def describe_columns(spark: SparkSession, database: str, table: str) -> list[dict]:
    """Columns in table order, each once: name, lower-case type, partition flag."""
    cols = spark.catalog.listColumns(qualified(database, table))
    return [
        {"position": i + 1, "column_name": c.name, "data_type": c.dataType.lower(), "is_partition": bool(c.isPartition)}
        for i, c in enumerate(cols)
    ]


def describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """``describe_columns`` as a DataFrame (position, name, type, is_partition)."""
    schema = "position INT, column_name STRING, data_type STRING, is_partition BOOLEAN"
    rows = [(d["position"], d["column_name"], d["data_type"], d["is_partition"]) for d in describe_columns(spark, database, table)]
    return spark.createDataFrame(rows, schema)


def show_partitions(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Registered partitions as ``k=v/k=v`` text, values in escaped folder form."""
    return spark.sql(f"SHOW PARTITIONS {qualified(database, table)}")


def _unescape(value: str) -> str | None:
    if value == "__HIVE_DEFAULT_PARTITION__":
        return None
    out, i = [], 0
    while i < len(value):
        if value[i] == "%" and i + 2 < len(value) and all(ch in "0123456789ABCDEFabcdef" for ch in value[i + 1 : i + 3]):
            out.append(chr(int(value[i + 1 : i + 3], 16)))
            i += 3
        else:
            out.append(value[i])
            i += 1
    return "".join(out)


def partition_specs(spark: SparkSession, database: str, table: str) -> list[dict[str, str | None]]:
    """Registered partitions as decoded ``{column: value}`` dicts (metadata)."""
    specs = []
    for r in show_partitions(spark, database, table).collect():
        spec = {}
        for part in r.partition.split("/"):
            k, v = part.split("=", 1)
            spec[_unescape(k)] = _unescape(v)
        specs.append(spec)
    return specs


def show_databases(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def show_tables(spark: SparkSession, database: str) -> DataFrame:
    """Permanent tables of a database (temporary views left out)."""
    return spark.sql(f"SHOW TABLES IN {quote_ident(database)}").where(~F.col("isTemporary"))


def save_as_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    fmt: str = "json",
    partition_by: Sequence[str] = (),
    view: bool = True,
) -> DataFrame:
    """Replace a managed catalog table with ``df`` and return it as read
    through the catalog.  Partitioned saves are rebalanced on their keys, and
    the table is also exposed as the session view ``<table>_temp_view``."""
    create_database(spark, database)
    name = qualified(database, table)
    src = df.hint("rebalance", *partition_by) if partition_by else df
    src.write.saveAsTable(name, format=fmt, mode="overwrite", partitionBy=list(partition_by) or None)
    out = spark.table(name)
    if view:
        out.createOrReplaceTempView(f"{table}_temp_view")
    return out


def create_temp_view(df: DataFrame, name: str) -> str:
    df.createOrReplaceTempView(name)
    return name


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    return spark.sql(text)
