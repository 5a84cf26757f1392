"""Declared schemas of the sales data model.

Every reader in the package is given one of these schemas; nothing is
inferred, so a malformed value never changes a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed sales rows as stamped by the loader.
SALE_ROWS = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The seven positional fields of a landed sales CSV line.
SALES_CSV = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# Data columns of the published detail; partition columns follow them.
DETAIL_DATA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("total_sale_amount", T.DoubleType()),
        T.StructField("price_category", T.StringType()),
    ]
)
DETAIL_PARTITIONS = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("region", T.StringType())]
)
DETAIL = T.StructType(DETAIL_DATA.fields + DETAIL_PARTITIONS.fields)

CATEGORY_STATS = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("product_count", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

REGION_STATS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("sale_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_sale_amount", T.DoubleType()),
    ]
)

# Category/region summary as stored: data columns, then the category folder.
CATEGORY_REGION_DATA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("sale_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)
CATEGORY_REGION_STORED = T.StructType(
    CATEGORY_REGION_DATA.fields + [T.StructField("category", T.StringType())]
)

# Year/month partitioned table: data columns, then partition columns.
MONTHLY_DATA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("sale_date", T.StringType()),
    ]
)
MONTHLY_PARTITIONS = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
MONTHLY = T.StructType(MONTHLY_DATA.fields + MONTHLY_PARTITIONS.fields)

MONTHLY_DATA_DDL = "id BIGINT, product STRING, amount DOUBLE, sale_date STRING"
MONTHLY_PARTITIONS_DDL = "year INT, month INT"


def ddl(schema: T.StructType) -> str:
    """Render a schema as a column list usable in CREATE TABLE."""
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)


# Input tables of the loading and definition tools.
LANDED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LOAD_FILES = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("row_no", T.IntegerType())] + MONTHLY_DATA.fields
)

LOAD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("database", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("spec", T.StringType()),
        T.StructField("overwrite", T.BooleanType()),
    ]
)

TABLE_DEFS = T.StructType(
    [T.StructField("def_id", T.LongType())]
    + [
        T.StructField(n, T.StringType())
        for n in ("database", "table_name", "columns", "partition_columns", "storage", "location", "comment", "created_by")
    ]
)

# Declared schema of each input table, by table name.
INPUT_TABLES = {
    "sale_rows": SALE_ROWS,
    "landed_lines": LANDED_LINES,
    "monthly_rows": MONTHLY,
    "load_files": LOAD_FILES,
    "load_requests": LOAD_REQUESTS,
    "table_defs": TABLE_DEFS,
}
