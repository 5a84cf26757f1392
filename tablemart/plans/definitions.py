"""(Re)create partitioned tables from definition rows.

A definition row is a DDL request: database, table, data columns and
partition columns as ``name TYPE`` lists, storage, optional location,
comment and creator.  Applying one is a catalog operation, so the (small)
list of definitions is read on the driver and applied in ``def_id`` order;
no table data passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tablemart.operators import catalog

SUPPORTED_STORAGE = ("parquet", "orc", "textfile")
_NAME = re.compile("[A-Za-z0-9_]+")


@dataclass
class Definition:
    def_id: int
    database: str
    table_name: str
    columns: str
    partition_columns: str
    storage: str | None
    location: str | None
    comment: str | None
    created_by: str | None


@dataclass
class Outcome:
    definition: Definition
    applied: bool
    reason: str | None = None


def check_definition(spark: SparkSession, d: Definition) -> tuple[T.StructType, T.StructType, str] | str:
    """Parsed (data, partitions, storage) of a valid definition, else a reason."""
    for name in (d.database, d.table_name):
        if not _NAME.fullmatch(name or ""):
            return f"name {name!r} holds characters other than letters, digits and underscores"
    store = "parquet" if d.storage is None else d.storage.lower()
    if store not in SUPPORTED_STORAGE:
        return f"unsupported storage {d.storage!r}"
    try:
        data = catalog.parse_columns(spark, d.columns or "")
        parts = catalog.parse_columns(spark, d.partition_columns or "")
    except Exception as e:  # Spark's DDL parser rejects unknown types and bad syntax
        return f"bad column list: {str(e).splitlines()[0]}"
    if not data.fields:
        return "no data columns"
    if not parts.fields:
        return "no partition columns"
    if any(f.metadata or not f.nullable for f in data.fields + parts.fields):
        return "a column has more than a name and a type"
    names = [f.name.lower() for f in data.fields + parts.fields]
    if len(set(names)) != len(names):
        return "a column name occurs twice"
    return data, parts, store


def apply_definition(
    spark: SparkSession,
    d: Definition,
    database_of: Callable[[str], str],
    location_of: Callable[[str], str],
    database_location_of: Callable[[str], str | None] = lambda name: None,
) -> Outcome:
    """Apply one definition: create the database if absent, drop any table of
    that name with its data, and create the table empty."""
    checked = check_definition(spark, d)
    if isinstance(checked, str):
        return Outcome(d, False, checked)
    data, parts, store = checked
    db = database_of(d.database)
    props = {"created_by": d.created_by} if d.created_by is not None else None
    try:
        catalog.create_database(spark, db, database_location_of(d.database))
        catalog.create_table(
            spark,
            db,
            d.table_name,
            data,
            parts,
            storage=store,
            location=location_of(d.location) if d.location else None,
            comment=d.comment,
            properties=props,
            if_exists="replace",
        )
    except (AnalysisException, catalog.CatalogError) as e:
        return Outcome(d, False, str(e).splitlines()[0])
    return Outcome(d, True)


def read_definitions(defs: DataFrame) -> list[Definition]:
    # Definition rows are DDL requests (a bounded list), not table data.
    rows = defs.orderBy("def_id").collect()
    return [Definition(**{k: r[k] for k in Definition.__dataclass_fields__}) for r in rows]


def create_tables_from_definitions(
    spark: SparkSession,
    defs: DataFrame,
    database_of: Callable[[str], str] = lambda name: name.strip().lower(),
    location_of: Callable[[str], str] = lambda path: path,
    database_location_of: Callable[[str], str | None] = lambda name: None,
) -> list[Outcome]:
    """Apply every definition in order and return what happened to each."""
    return [
        apply_definition(spark, d, database_of, location_of, database_location_of) for d in read_definitions(defs)
    ]
