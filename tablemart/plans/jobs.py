"""Ready-to-run jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet``, runs one library operation over all of their
rows and returns the result as a DataFrame.  Jobs that write files or
catalog objects do so in a fresh :class:`~tablemart.session.Workspace`, so
repeated or concurrent runs never collide, and they leave their outputs in
place for the returned DataFrame to read.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.functions.csvtext import csv_fields
from tablemart.functions.specs import parse_spec, spec_predicate
from tablemart.operators import catalog, dedupe, history, layout, reports, topk
from tablemart.operators.dedupe import latest_versions
from tablemart.operators.enrich import enrich_sales as _enrich
from tablemart.operators.enrich import filter_equals, published_detail
from tablemart.operators.migrate import migrate_table
from tablemart.operators.partitions import load_partition, partition_counts, table_rows
from tablemart.operators.profile import profile_table
from tablemart.operators.upsert import upsert_into_table
from tablemart.plans import archive, clean, definitions, etl, monthly, refresh, withdraw
from tablemart.session import Workspace
from tablemart.sources import landed
from tablemart.sources.files import from_rows, land_csv, read_csv, read_json, read_table_files, table_path, write_files

log = logging.getLogger(__name__)

SAMPLE_DB = "sample_db"
SAMPLE_TABLE = "sales_data_sample"
MONTHLY_TABLE = "sales_monthly"


def sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_files(spark, data_dir, "sale_rows")


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich(sale_rows(spark, data_dir))


def monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_files(spark, data_dir, "monthly_rows").select(*[f.name for f in schemas.MONTHLY.fields])


# ---------------------------------------------------------------- row level
def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with parsed date, amount and price band."""
    return enriched_sales(spark, data_dir)


def filter_category(spark: SparkSession, data_dir: str, category: str = "Electronics") -> DataFrame:
    """Enriched sales of exactly one category."""
    return filter_equals(enriched_sales(spark, data_dir), "category", category)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of full sales rows."""
    return topk.preview_rows(sale_rows(spark, data_dir), n)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of sales rows, as one ``total_rows`` value."""
    return reports.row_count(sale_rows(spark, data_dir))


# ------------------------------------------------------------------ reports
def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: sale rows, units, average unit price and revenue."""
    return reports.category_stats(enriched_sales(spark, data_dir))


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: sales, revenue and average sale amount."""
    return reports.region_stats(enriched_sales(spark, data_dir))


def category_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, region) pair that occurs: sales and revenue."""
    return reports.category_region_stats(enriched_sales(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (product, category): unrounded revenue and units."""
    return reports.product_revenue(enriched_sales(spark, data_dir))


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per price band."""
    return reports.price_band_counts(enriched_sales(spark, data_dir))


def region_price_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and revenue per (region, price band)."""
    return reports.region_price_band_stats(enriched_sales(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and revenue per (year, month of the sale date, category)."""
    return reports.monthly_category_revenue(enriched_sales(spark, data_dir))


def invalid_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts that are not valid yyyy-MM-dd dates, with their row counts."""
    return reports.invalid_sale_dates(sale_rows(spark, data_dir))


def source_file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed source file: rows, distinct sales, load window, unusable rows."""
    return reports.source_file_load_audit(sale_rows(spark, data_dir))


def duplicate_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids carried by several rows: exact repeats versus later versions."""
    return dedupe.duplicate_sale_rows(sale_rows(spark, data_dir))


def monthly_partition_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year/month partition: rows with unparseable or out-of-month dates."""
    return reports.monthly_partition_date_check(monthly_rows(spark, data_dir))


def approx_distinct_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and an approximate distinct product count per category."""
    return reports.approx_distinct_products_by_category(sale_rows(spark, data_dir))


def approx_sale_amount_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per region."""
    return reports.approx_amount_quantiles_by_region(enriched_sales(spark, data_dir))


def sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: returned rows (quantity below zero), units and refunds."""
    return reports.sales_returns(enriched_sales(spark, data_dir))


def late_sale_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: rows, rows loaded more than a week late, longest delay."""
    return reports.late_sale_arrivals(sale_rows(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories stored under several spellings (case or surrounding spaces)."""
    return reports.spelling_variants(sale_rows(spark, data_dir), "category")


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions stored under several spellings (case or surrounding spaces)."""
    return reports.spelling_variants(sale_rows(spark, data_dir), "region")


def top_sales_in_category(spark: SparkSession, data_dir: str, category: str = "Electronics") -> DataFrame:
    """The five largest single sales of one category."""
    return topk.top_sales_in_category(enriched_sales(spark, data_dir), category)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five (product, category) pairs with the most revenue."""
    return topk.top_products_by_revenue(topk.rounded_revenue_by_product(enriched_sales(spark, data_dir)))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every category, its five products with the most revenue."""
    return topk.top_products_per_category(topk.rounded_revenue_by_product(enriched_sales(spark, data_dir)))


def top_sales_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every region, its five largest single sales."""
    return topk.top_sales_per_region(enriched_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by revenue and classed by the share of it that they bring."""
    return history.product_abc_classes(sale_rows(spark, data_dir))


def monthly_revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sale month as it was known at the end of every later month."""
    return history.monthly_revenue_as_known(sale_rows(spark, data_dir))


def forecast_daily_sales(spark: SparkSession, data_dir: str, month: datetime.date = datetime.date(2025, 12, 1)) -> DataFrame:
    """Expected and actual sales per category and day of a month."""
    return history.forecast_daily_sales(sale_rows(spark, data_dir), month)


def profile_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, extremes and most frequent value of every column of the sales rows."""
    return profile_table(sale_rows(spark, data_dir))


# ------------------------------------------------------- current versions
def upsert_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sale versions into a current-state table keyed by sale_id."""
    ws = Workspace(spark, "upsert")
    db = ws.create_database("sales")
    return upsert_into_table(spark, db, "current_sales", sale_rows(spark, data_dir))


def current_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category statistics over the latest version of every sale."""
    return reports.category_stats(_enrich(latest_versions(sale_rows(spark, data_dir))))


# ----------------------------------------------------------- landed lines
def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_files(spark, data_dir, "landed_lines")


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every landed data line, bad fields NULL."""
    return landed.parse_landed_lines(landed_lines(spark, data_dir))


def quarantine_bad_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed lines into typed good rows and a quarantine; return the
    quarantine as written."""
    ws = Workspace(spark, "quarantine")
    out = ws.path("ingested")
    landed.ingest_landed_lines(landed_lines(spark, data_dir), out)
    return landed.read_quarantine(spark, out)


def landing_to_published_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines -> typed records -> enriched -> partitioned JSON."""
    ws = Workspace(spark, "landing")
    records = landed.parse_landed_lines(landed_lines(spark, data_dir)).drop("file_path", "line_no")
    out = ws.path("detail")
    write_files(
        published_detail(_enrich(records)), out, fmt="json", partition_by=etl.DETAIL_KEYS, cluster="rebalance"
    )
    return etl.read_detail(spark, out)


def land_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land sales rows as headed CSV (refusing an existing folder) and read
    them back with the declared schema."""
    ws = Workspace(spark, "land")
    out = ws.path("landed_csv")
    rows = sale_rows(spark, data_dir).select(*[f.name for f in schemas.SALES_CSV.fields])
    land_csv(rows, out, mode="error")
    return read_csv(spark, out, schemas.SALES_CSV)


# ------------------------------------------------------- files and layout
def cluster_by_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-cluster enriched sales on (category, region); report the layout."""
    keys = list(etl.DETAIL_KEYS)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = layout.cluster_by_keys(enriched_sales(spark, data_dir), keys, partitions)
    log.info("sales are clustered on %s into %s partitions", keys, partitions)
    return layout.partition_layout(clustered, keys)


def _write_detail(spark: SparkSession, data_dir: str, path: str) -> str:
    detail = published_detail(enriched_sales(spark, data_dir))
    return write_files(detail, path, fmt="json", partition_by=etl.DETAIL_KEYS, cluster="rebalance")


def _pair_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("category", "region").agg(F.count(F.lit(1)).alias("row_count"))


def write_partitioned_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail under category=/region= folders; count rows per folder."""
    ws = Workspace(spark, "detail")
    path = _write_detail(spark, data_dir, ws.path("detail"))
    return _pair_counts(etl.read_detail(spark, path))


def write_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region summary as JSON lines, replacing the folder; read it back."""
    ws = Workspace(spark, "summary")
    path = write_files(region_stats(spark, data_dir), ws.path("region_stats"), fmt="json", mode="overwrite")
    return read_json(spark, path, schemas.REGION_STATS)


def write_category_partitioned_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair summary under category folders, without redistributing; read it back."""
    ws = Workspace(spark, "catsummary")
    summary = reports.pair_stats(enriched_sales(spark, data_dir)).select("region", "sale_count", "total_revenue", "category")
    path = write_files(summary, ws.path("category_region_stats"), fmt="json", partition_by=["category"])
    return etl.read_category_region_summary(spark, path)


def read_published_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job, then read its detail folder with the declared schema."""
    ws = Workspace(spark, "readjson")
    out = etl.run_sales_etl(spark, sale_rows(spark, data_dir), ws.path("sales"))
    return etl.read_detail(spark, out.detail)


def sales_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch sales job; returns the published detail as read back."""
    ws = Workspace(spark, "etl")
    out = etl.run_sales_etl(spark, sale_rows(spark, data_dir), ws.path("sales"))
    return etl.read_detail(spark, out.detail)


# ----------------------------------------------------------- catalog tables
def save_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the region summary as a managed JSON table, replacing any earlier one."""
    ws = Workspace(spark, "saveas")
    db = ws.create_database("sales")
    return catalog.save_as_table(spark, region_stats(spark, data_dir), db, "sales_region_stats", view=False)


def save_as_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the detail as a managed JSON table partitioned by category and region."""
    ws = Workspace(spark, "saveaspart")
    db = ws.create_database("sales")
    detail = published_detail(enriched_sales(spark, data_dir))
    return catalog.save_as_table(spark, detail, db, "sales_transformed", partition_by=etl.DETAIL_KEYS, view=False)


def _published(spark: SparkSession, data_dir: str, label: str) -> tuple[Workspace, str, etl.EtlOutputs]:
    ws = Workspace(spark, label)
    db = ws.create_database("sales")
    out = etl.publish_sales_run(spark, sale_rows(spark, data_dir), ws.path("sales"), db)
    return ws, db, out


def publish_sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job, register its outputs, report what each table holds."""
    _ws, db, _out = _published(spark, data_dir, "publish")
    return etl.published_table_report(spark, db)


def inspect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales job's outputs, then inspect each published table."""
    _ws, db, _out = _published(spark, data_dir, "inspect")
    return etl.inspection_summary(spark, db, [t for t, *_ in etl.PUBLISHED_TABLES])


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales job's outputs, then report its three summaries
    and the top-5 lists from them."""
    _ws, db, _out = _published(spark, data_dir, "report")
    return etl.ranked_report_sections(etl.sales_report(spark, db))


def describe_published_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales job, then describe the detail table's columns."""
    _ws, db, _out = _published(spark, data_dir, "describe")
    return catalog.describe_table(spark, db, "sales_transformed")


def drop_external_table_keeps_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the published detail table, then re-register the untouched folder."""
    _ws, db, out = _published(spark, data_dir, "dropext")
    catalog.drop_table(spark, db, "sales_transformed")
    catalog.register_external(spark, db, "sales_transformed", schemas.DETAIL, out.detail, partition_by=etl.DETAIL_KEYS)
    return _pair_counts(spark.table(catalog.qualified(db, "sales_transformed")))


def register_partitioned_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare a table over a key=value folder tree; list its partitions."""
    ws = Workspace(spark, "register")
    path = _write_detail(spark, data_dir, ws.path("detail"))
    db = ws.create_database("sales")
    catalog.register_external(spark, db, "sales_transformed", schemas.DETAIL, path, partition_by=etl.DETAIL_KEYS)
    return catalog.show_partitions(spark, db, "sales_transformed")


def recover_new_partitions(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Register the detail of early rows, append the rest into the same folder,
    then recover partitions so every row is readable."""
    ws = Workspace(spark, "recover")
    enriched = enriched_sales(spark, data_dir)
    early = F.col("loaded_at") < F.to_timestamp(F.lit(cutoff))  # an ISO instant with its offset
    path = ws.path("detail")
    write_files(published_detail(enriched.where(early)), path, fmt="json", partition_by=etl.DETAIL_KEYS, cluster="rebalance")
    db = ws.create_database("sales")
    catalog.register_external(spark, db, "sales_transformed", schemas.DETAIL, path, partition_by=etl.DETAIL_KEYS)
    write_files(
        published_detail(enriched.where(~early)), path, fmt="json", mode="append", partition_by=etl.DETAIL_KEYS, cluster="rebalance"
    )
    catalog.recover_partitions(spark, db, "sales_transformed")
    return _pair_counts(spark.table(catalog.qualified(db, "sales_transformed")))


def sql_over_temp_view(
    spark: SparkSession,
    data_dir: str,
    statement: str = "SELECT price_category, COUNT(*) AS n FROM sales_transformed_temp_view GROUP BY price_category",
) -> DataFrame:
    """Run a SQL statement over the enriched sales, which it finds under the
    name ``sales_transformed_temp_view``."""
    catalog.create_temp_view(enriched_sales(spark, data_dir), "sales_transformed_temp_view")
    return catalog.run_sql(spark, statement)


# ---------------------------------------------------------- definitions
def _apply_definitions(spark: SparkSession, data_dir: str, label: str) -> Workspace:
    ws = Workspace(spark, label)
    defs = read_table_files(spark, data_dir, "table_defs")
    definitions.create_tables_from_definitions(
        spark,
        defs,
        database_of=ws.database,
        location_of=lambda p: ws.path("locations", p),
        database_location_of=ws.database_location,
    )
    return ws


def _run_tables(spark: SparkSession, ws: Workspace) -> list[tuple[str, str, str]]:
    """(logical db, table, physical db) of every table the run created."""
    out = []
    for phys in ws.databases():
        for t in spark.catalog.listTables(phys):
            if not t.isTemporary:
                out.append((ws.logical(phys), t.name.lower(), phys))
    return sorted(out)


def create_tables_from_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the definitions, then describe every resulting table's columns."""
    ws = _apply_definitions(spark, data_dir, "defs")
    rows = []
    for logical_db, table, phys in _run_tables(spark, ws):
        storage = catalog.table_storage(spark, phys, table)
        for c in catalog.describe_columns(spark, phys, table):
            rows.append((logical_db, table, c["column_name"], c["data_type"], c["is_partition"], c["position"], storage))
    schema = (
        "database STRING, table_name STRING, column_name STRING, data_type STRING, "
        "is_partition BOOLEAN, position INT, storage STRING"
    )
    return spark.createDataFrame(rows, schema)


def list_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases after the table definitions are applied."""
    ws = _apply_definitions(spark, data_dir, "listdb")
    own = {ws.logical(r.namespace) for r in catalog.show_databases(spark).collect()} - {None}
    names = sorted({"default"} | own)
    return spark.createDataFrame([(n,) for n in names], "namespace STRING")


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanent tables after the table definitions are applied."""
    ws = _apply_definitions(spark, data_dir, "listtables")
    rows = [(db, t) for db, t, _ in _run_tables(spark, ws)]
    return spark.createDataFrame(rows, "database STRING, table_name STRING")


def table_location_and_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per defined table: external or managed, comment, creator and storage."""
    ws = _apply_definitions(spark, data_dir, "tableprops")
    rows = []
    for logical_db, table, phys in _run_tables(spark, ws):
        info = spark.catalog.getTable(f"{phys}.{table}")
        props = catalog.table_properties(spark, phys, table)
        rows.append(
            (
                logical_db,
                table,
                info.tableType == "EXTERNAL",
                info.description,
                props.get("created_by"),
                catalog.table_storage(spark, phys, table),
            )
        )
    schema = "database STRING, table_name STRING, is_external BOOLEAN, comment STRING, created_by STRING, storage STRING"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------- monthly tables
def _monthly_table(spark: SparkSession, label: str, storage: str = "parquet") -> tuple[Workspace, str]:
    ws = Workspace(spark, label)
    db = ws.create_database(SAMPLE_DB)
    monthly.create_monthly_table(spark, db, SAMPLE_TABLE, storage=storage)
    return ws, db


def seed_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure the year/month table, replace each input month, read back by id."""
    ws = Workspace(spark, "seed")
    db = ws.create_database(SAMPLE_DB)
    return monthly.seed_monthly_table(spark, db, SAMPLE_TABLE, monthly_rows(spark, data_dir))


def _create_and_fill(spark: SparkSession, data_dir: str, storage: str) -> DataFrame:
    _ws, db = _monthly_table(spark, f"create_{storage}", storage)
    monthly.fill_by_partition(spark, db, SAMPLE_TABLE, monthly_rows(spark, data_dir))
    return table_rows(spark, db, SAMPLE_TABLE)


def create_table_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-create the year/month table as Parquet and fill it by partition."""
    return _create_and_fill(spark, data_dir, "parquet")


def create_table_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-create the year/month table as ORC and fill it by partition."""
    return _create_and_fill(spark, data_dir, "orc")


def create_table_textfile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-create the year/month table as Ctrl-A text and fill it by partition."""
    return _create_and_fill(spark, data_dir, "textfile")


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-if-absent on a missing table, fill it, then again with another
    column list: the second call keeps the table and its rows."""
    ws = Workspace(spark, "ifabsent")
    db = ws.create_database(SAMPLE_DB)
    monthly.create_monthly_table(spark, db, SAMPLE_TABLE, if_exists="keep")
    monthly.fill_by_partition(spark, db, SAMPLE_TABLE, monthly_rows(spark, data_dir))
    catalog.create_table(spark, db, SAMPLE_TABLE, "id BIGINT, note STRING", "year INT", if_exists="keep")
    return table_rows(spark, db, SAMPLE_TABLE)


def insert_overwrite_partition(
    spark: SparkSession, data_dir: str, target: tuple[int, int] = (2024, 1), source: tuple[int, int] = (2024, 3)
) -> DataFrame:
    """Replace one partition with the rows of another month."""
    from tablemart.operators.partitions import insert_overwrite_partition as overwrite

    _ws, db = _monthly_table(spark, "overwrite")
    rows = monthly_rows(spark, data_dir)
    monthly.fill_by_partition(spark, db, SAMPLE_TABLE, rows)
    src = rows.where((F.col("year") == source[0]) & (F.col("month") == source[1]))
    overwrite(spark, db, SAMPLE_TABLE, {"year": target[0], "month": target[1]}, src)
    return table_rows(spark, db, SAMPLE_TABLE)


def _first_file(files: DataFrame) -> str:
    return files.agg(F.min("file_path")).first()[0]


def _load(spark: SparkSession, data_dir: str, overwrite: bool, spec: str, file_path: str | None) -> DataFrame:
    _ws, db = _monthly_table(spark, "load")
    monthly.fill_by_partition(spark, db, SAMPLE_TABLE, monthly_rows(spark, data_dir))
    files = read_table_files(spark, data_dir, "load_files")
    path = file_path or _first_file(files)
    staged = files.where(F.col("file_path") == path)
    rows = load_partition(spark, db, SAMPLE_TABLE, spec, staged, overwrite=overwrite)
    log.info("partition %s holds %s rows after the load", spec, rows)
    return table_rows(spark, db, SAMPLE_TABLE)


def load_partition_append(
    spark: SparkSession, data_dir: str, spec: str = "year=2024,month=3", file_path: str | None = None
) -> DataFrame:
    """Append one staged file to the partition a spec names; return the table."""
    return _load(spark, data_dir, False, spec, file_path)


def load_partition_overwrite(
    spark: SparkSession, data_dir: str, spec: str = "year=2024,month=3", file_path: str | None = None
) -> DataFrame:
    """Replace the partition a spec names with one staged file; return the table."""
    return _load(spark, data_dir, True, spec, file_path)


def rows_in_partition_spec(spark: SparkSession, data_dir: str, spec: str = "year=2024,month=3") -> DataFrame:
    """Rows of the monthly data in the partition a spec names."""
    values = parse_spec(spec, monthly.PARTITION_KEYS)
    return monthly_rows(spark, data_dir).where(spec_predicate(values))


def _loaded_tables(spark: SparkSession, data_dir: str, label: str):
    ws = Workspace(spark, label)
    db = ws.create_database(SAMPLE_DB)
    for t in (SAMPLE_TABLE, MONTHLY_TABLE):
        monthly.create_monthly_table(spark, db, t)
    targets = {(SAMPLE_DB, t): catalog.qualified(db, t) for t in (SAMPLE_TABLE, MONTHLY_TABLE)}
    decisions = monthly.apply_partition_loads(
        spark,
        read_table_files(spark, data_dir, "load_requests"),
        read_table_files(spark, data_dir, "load_files"),
        targets,
    )
    return db, decisions


def apply_partition_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every load request; return both tables' final contents."""
    db, _ = _loaded_tables(spark, data_dir, "apply")
    parts = [
        table_rows(spark, db, t).select(F.lit(t).alias("table_name"), *[f.name for f in schemas.MONTHLY.fields])
        for t in (SAMPLE_TABLE, MONTHLY_TABLE)
    ]
    return parts[0].unionByName(parts[1])


def partition_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: applied or rejected, and its partition's rows right after."""
    _db, decisions = _loaded_tables(spark, data_dir, "loadcounts")
    return decisions.select(
        "request_id",
        "status",
        F.col("table_key").alias("table_name"),
        "year",
        "month",
        "rows_loaded",
        "partition_rows",
    )


def money_rounding_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and average sale per day and region, rounded half up."""
    return reports.daily_region_revenue(enriched_sales(spark, data_dir))


def csv_quoting_corner_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of CSV lines with unusual quotes, one row per field."""
    lines = spark.read.schema("line_id BIGINT, line STRING").parquet(table_path(data_dir, "quoted_lines"))
    fields = lines.where("line <> ''").select("line_id", F.posexplode(csv_fields("line")).alias("at", "field"))
    return fields.select("line_id", (F.col("at") + 1).alias("position"), "field")


LITERAL_ROWS = {
    (2024, 1): [(1, "Widget A", 100.50, "2024-01-05"), (2, "Widget B", 250.00, "2024-01-10"), (3, "Widget C", 89.99, "2024-01-15")],
    (2024, 2): [(4, "Widget D", 175.25, "2024-02-03"), (5, "Widget E", 320.00, "2024-02-14")],
}


def insert_literal_rows(spark: SparkSession, data_dir: str, rows: dict[tuple[int, int], list[tuple]] = LITERAL_ROWS) -> DataFrame:
    """Replace partitions of the monthly table with literal rows, all in one
    write, so that a value that fits no column leaves the table unchanged."""
    _ws, db = _monthly_table(spark, "literals")
    monthly.fill_by_partition(spark, db, SAMPLE_TABLE, monthly_rows(spark, data_dir))
    literals = from_rows(spark, [(*r, *part) for part, listed in rows.items() for r in listed], schemas.MONTHLY)
    return monthly.seed_monthly_table(spark, db, SAMPLE_TABLE, literals)


def dated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    log_schema = "request_id BIGINT, requested_at TIMESTAMP, file_path STRING, year INT, month INT, overwrite BOOLEAN"
    return spark.read.schema(log_schema).parquet(table_path(data_dir, "dated_loads"))


def load_requests_late_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a log of dated loads to an empty monthly table by request time."""
    _ws, db = _monthly_table(spark, "dated")
    rows = monthly.rows_after_loads(dated_loads(spark, data_dir), read_table_files(spark, data_dir, "load_files"))
    monthly.fill_by_partition(spark, db, SAMPLE_TABLE, rows)
    return table_rows(spark, db, SAMPLE_TABLE)


def double_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that several loads have left in the monthly table, with those loads."""
    return monthly.double_loaded_files(dated_loads(spark, data_dir), read_table_files(spark, data_dir, "load_files"))


def publish_twice_is_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales job three times into the same places, first with
    category and region exchanged, and count the rows of every partition."""
    ws = Workspace(spark, "republish")
    db = ws.create_database("sales")
    sales = sale_rows(spark, data_dir)
    exchanged = sales.withColumns({"category": F.col("region"), "region": F.col("category")})
    for rows in (exchanged, sales, sales):
        etl.publish_sales_run(spark, rows, ws.path("sales"), db)
    return etl.published_partition_counts(spark, db)


def withdraw_delivery(spark: SparkSession, data_dir: str, delivery: str = "landing/sales/dt=2024-12") -> DataFrame:
    """Publish the current sales, then take back what some landed files brought."""
    ws = Workspace(spark, "withdraw")
    db, sales = ws.create_database("sales"), sale_rows(spark, data_dir)
    # Stored, as publishing reads its sales twice, and without the column that isn't published.
    current = dedupe.latest_versions(sales.drop("source_file"))
    stored = write_files(current, ws.path("current"), fmt="parquet")
    out = etl.publish_sales_run(spark, spark.read.schema(current.schema).parquet(stored), ws.path("sales"), db)
    withdraw.withdraw_delivery(spark, sales, db, "sales_transformed", out, delivery)
    return etl.read_detail(spark, out.detail)


def publish_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current, usable sales with one spelling per category and region."""
    ws = Workspace(spark, "clean")
    out = clean.publish_clean_sales(spark, sale_rows(spark, data_dir), ws.path("sales"))
    return etl.read_detail(spark, out.detail)


def refresh_monthly_sales(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Fill a monthly table with the sales loaded before an instant, then
    refresh it with the later ones."""
    ws = Workspace(spark, "refresh")
    db = ws.create_database("sales")
    sales = sale_rows(spark, data_dir)
    early = F.col("loaded_at") < F.to_timestamp(F.lit(cutoff))
    refresh.refresh_monthly_sales(spark, db, MONTHLY_TABLE, sales.where(early))
    return refresh.refresh_monthly_sales(spark, db, MONTHLY_TABLE, sales.where(~early))


def migrate_table_definition(
    spark: SparkSession,
    data_dir: str,
    columns: str = "id BIGINT, product_name STRING, amount DOUBLE, sale_date DATE, region STRING",
    renamed: dict[str, str] = {"product_name": "product"},
    storage: str = "parquet",
) -> DataFrame:
    """Move the monthly table from ORC to a new definition, with all its rows."""
    ws, db = _monthly_table(spark, "migrate", "orc")
    monthly.fill_by_partition(spark, db, SAMPLE_TABLE, monthly_rows(spark, data_dir))
    return migrate_table(spark, db, SAMPLE_TABLE, columns, ws.path("unconverted"), renamed, storage)


def archive_closed_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Move a year of the monthly table to an archive; all rows of both tables."""
    ws, db = _monthly_table(spark, "archive")
    monthly.fill_by_partition(spark, db, SAMPLE_TABLE, monthly_rows(spark, data_dir))
    archive_db = ws.create_database("archive")
    archived = archive.archive_year(spark, db, SAMPLE_TABLE, year, archive_db, ws.path("archive"))
    both = [(SAMPLE_TABLE, table_rows(spark, db, SAMPLE_TABLE)), (archived, table_rows(spark, archive_db, archived))]
    here, there = (rows.select(F.lit(name).alias("table_name"), *schemas.MONTHLY.fieldNames()) for name, rows in both)
    return here.unionByName(there)


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of both monthly tables after the loads, with row counts."""
    db, _ = _loaded_tables(spark, data_dir, "listparts")
    parts = [partition_counts(spark, db, t).select(F.lit(t).alias("table_name"), "partition", "row_count") for t in (SAMPLE_TABLE, MONTHLY_TABLE)]
    return parts[0].unionByName(parts[1])
