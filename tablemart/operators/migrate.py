"""Giving an existing table a new definition without losing rows."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemart.functions.dates import parse_iso_date
from tablemart.operators import catalog
from tablemart.operators.partitions import append_rows, table_rows
from tablemart.sources.files import write_files


def _converted(old: T.StructField | None, new: T.StructField) -> Column:
    if old is None:
        return F.lit(None).cast(new.dataType)
    value = F.col(catalog.quote_ident(old.name))
    if old.dataType == new.dataType:
        return value
    if isinstance(old.dataType, T.StringType) and isinstance(new.dataType, T.DateType):
        return parse_iso_date(value)
    return value.try_cast(new.dataType)


def migrate_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns: str | T.StructType,
    rejects: str,
    renamed: Mapping[str, str] | None = None,
    storage: str = "parquet",
) -> DataFrame:
    """Store a table anew with other data ``columns`` and return it.

    ``renamed`` maps new column names to old ones; a column that the old table
    lacks is NULL.  Partitions stay.  A value that its new type can't hold
    becomes NULL, and its old row is written to the folder ``rejects`` with
    the names of such columns.  The old table is dropped only once the new one
    is complete and has its name, so a failure leaves it as it was.
    """
    old = table_rows(spark, database, table)
    parts = catalog.partition_columns(spark, database, table)
    fields = {f.name.lower(): f for f in old.schema.fields if f.name not in parts}
    new = catalog.parse_columns(spark, columns)
    pairs = [(fields.get((renamed or {}).get(f.name, f.name).lower()), f) for f in new.fields]

    lost = [
        F.when(F.col(catalog.quote_ident(o.name)).isNotNull() & _converted(o, n).isNull(), n.name) for o, n in pairs if o is not None
    ]
    unconverted = F.array_compact(F.array(*lost)) if lost else F.array().cast("array<string>")
    write_files(old.withColumn("unconverted", unconverted).where(F.size("unconverted") > 0), rejects, fmt="json")

    fresh = f"{table}_{uuid.uuid4().hex[:12]}"
    folder = f"{catalog.database_location(spark, database)}/{fresh}"
    partitions = T.StructType([f for f in old.schema.fields if f.name in parts])
    try:
        catalog.create_table(spark, database, fresh, new, partitions, storage=storage, location=folder, if_exists="error")
        append_rows(spark, database, fresh, old.select(*[_converted(o, n).alias(n.name) for o, n in pairs], *parts))
        catalog.replace_tables(spark, database, {table: fresh}, purge_data=True)
    except Exception:
        catalog.drop_table(spark, database, fresh, purge_data=True)
        raise
    return table_rows(spark, database, table)
