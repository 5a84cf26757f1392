"""The batch sales job and the publishing of its outputs as catalog tables.

``run_sales_etl`` enriches every sales row, writes the detail as JSON lines
under ``category=/region=`` folders and writes three summaries.  The three
summaries come from one aggregation at (category, region) grain whose
partial sums are rolled up to category and to region, so the source is
scanned for them once and shuffled once, however large it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.functions.money import money_mean_from_parts, money_sum_parts, money_total_from_parts
from tablemart.operators import catalog
from tablemart.operators.enrich import enrich_sales, published_detail
from tablemart.operators.ranking import number_rows
from tablemart.sources.files import cluster_for_write, read_json, write_files

DETAIL_KEYS = ("category", "region")
# Compressed JSON lines take about a sixth of the space; readers need no option.
DETAIL_OPTIONS = {"compression": "gzip"}
SUMMARY_SUFFIXES = ("_category_stats", "_region_stats", "_category_region_stats")


@dataclass(frozen=True)
class EtlOutputs:
    detail: str
    category_stats: str
    region_stats: str
    category_region_stats: str


def etl_outputs(output: str) -> EtlOutputs:
    base = output.rstrip("/")
    return EtlOutputs(base, *[base + s for s in SUMMARY_SUFFIXES])


def pair_totals(enriched: DataFrame) -> DataFrame:
    """Mergeable partial statistics per (category, region).

    Money parts are exact decimal sums and sums of all other values (see
    :func:`tablemart.functions.money.money_sum_parts`), so rolling them up
    gives exactly what a direct aggregation would.
    """
    price = money_sum_parts("price")
    amount = money_sum_parts("price", "quantity")
    return enriched.groupBy(*DETAIL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("qty"),
        *[c.alias(f"price_{k}") for k, c in price.items()],
        *[c.alias(f"amount_{k}") for k, c in amount.items()],
    )


def _merged(prefix: str) -> list:
    return [
        F.sum(f"{prefix}_dec_sum").alias(f"{prefix}_dec_sum"),
        F.sum(f"{prefix}_n").alias(f"{prefix}_n"),
        F.sum(f"{prefix}_dbl_sum").alias(f"{prefix}_dbl_sum"),
    ]


def _total(prefix: str):
    return money_total_from_parts(F.col(f"{prefix}_dec_sum"), F.col(f"{prefix}_dbl_sum"))


def _mean(prefix: str):
    return money_mean_from_parts(F.col(f"{prefix}_dec_sum"), F.col(f"{prefix}_dbl_sum"), F.col(f"{prefix}_n"))


def summaries_from_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Roll the pair totals up into the category, region and pair summaries."""
    by_cat = (
        pairs.groupBy("category")
        .agg(F.sum("rows").alias("rows"), F.sum("qty").alias("qty"), *_merged("price"), *_merged("amount"))
        .select(
            "category",
            F.col("rows").cast("bigint").alias("product_count"),
            F.col("qty").cast("bigint").alias("total_quantity"),
            _mean("price").alias("avg_price"),
            _total("amount").alias("total_revenue"),
        )
    )
    by_region = (
        pairs.groupBy("region")
        .agg(F.sum("rows").alias("rows"), *_merged("amount"))
        .select(
            "region",
            F.col("rows").cast("bigint").alias("sale_count"),
            _total("amount").alias("total_revenue"),
            _mean("amount").alias("avg_sale_amount"),
        )
    )
    by_pair = pairs.select(
        "category", "region", F.col("rows").cast("bigint").alias("sale_count"), _total("amount").alias("total_revenue")
    )
    return by_cat, by_region, by_pair


def write_summaries(enriched: DataFrame, out: EtlOutputs, written: Callable[[str], None] = lambda name: None) -> None:
    """Replace the three summaries with those of the enriched sales."""
    pairs = pair_totals(enriched).persist()
    try:
        by_cat, by_region, by_pair = summaries_from_pairs(pairs)
        write_files(by_cat, out.category_stats, fmt="json", mode="overwrite")
        written("category_stats")
        write_files(by_region, out.region_stats, fmt="json", mode="overwrite")
        written("region_stats")
        stored = by_pair.select("region", "sale_count", "total_revenue", "category")
        write_files(stored, out.category_region_stats, fmt="json", mode="overwrite", partition_by=["category"])
        written("category_region_stats")
    finally:
        pairs.unpersist()


def write_detail(
    sales: DataFrame,
    path: str,
    cluster: str | None = "rebalance",
    max_records_per_file: int | None = None,
    options: dict | None = None,
) -> None:
    """Enrich ``sales`` and write them as the published detail.

    Rows are arranged for the write first and enriched then, as the derived
    columns need not travel.
    """
    write_files(
        published_detail(enrich_sales(cluster_for_write(sales, DETAIL_KEYS, cluster))),
        path,
        fmt="json",
        mode="overwrite",
        partition_by=DETAIL_KEYS,
        max_records_per_file=max_records_per_file,
        options={**DETAIL_OPTIONS, **(options or {})},
    )


def run_sales_etl(
    spark: SparkSession,
    sales: DataFrame,
    output: str,
    cluster: str = "rebalance",
    max_records_per_file: int | None = None,
    written: Callable[[str], None] = lambda name: None,
) -> EtlOutputs:
    """Enrich ``sales`` and replace the four JSON outputs under ``output``.

    Detail: ``<output>``, gzip files partitioned by category then region.  Summaries:
    ``<output>_category_stats``, ``<output>_region_stats`` and
    ``<output>_category_region_stats`` (the last partitioned by category).
    Every output folder is replaced whole, so no stale folder survives.
    ``written`` is called with the :class:`EtlOutputs` name of each output that
    is complete, from the thread that wrote it; an error it raises ends the run.
    """
    out = etl_outputs(output)

    def detail() -> None:
        write_detail(sales, out.detail, cluster, max_records_per_file)
        written("detail")

    # The detail and the summaries are independent jobs: submit them together
    # so the small summary stages run while the detail is being written.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for f in [pool.submit(detail), pool.submit(write_summaries, enrich_sales(sales), out, written)]:
            f.result()
    return out


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """The published detail with its declared schema; keys from folder names."""
    return read_json(spark, path, schemas.DETAIL, base_path=path)


def read_category_region_summary(spark: SparkSession, path: str) -> DataFrame:
    df = read_json(spark, path, schemas.CATEGORY_REGION_STORED, base_path=path)
    return df.select("category", "region", "sale_count", "total_revenue")


# The four published tables: name, schema, partition columns, output suffix.
PUBLISHED_TABLES = (
    ("sales_transformed", schemas.DETAIL, ("category", "region"), ""),
    ("sales_category_stats", schemas.CATEGORY_STATS, (), "_category_stats"),
    ("sales_region_stats", schemas.REGION_STATS, (), "_region_stats"),
    ("sales_category_region_stats", schemas.CATEGORY_REGION_STORED, ("category",), "_category_region_stats"),
)


def publish_sales_tables(spark: SparkSession, output: str, database: str, suffix: str = "") -> list[str]:
    """Register the job's four outputs as external JSON tables, with ``suffix``
    added to their names.

    Earlier definitions are dropped (their files stay) and re-created over
    the same folders; partitioned tables get their folders discovered.
    """
    names = []
    for table, schema, parts, folder in PUBLISHED_TABLES:
        catalog.register_external(spark, database, table + suffix, schema, output.rstrip("/") + folder, partition_by=parts)
        names.append(table + suffix)
    return names


def publish_sales_run(
    spark: SparkSession, sales: DataFrame, folder: str, database: str, written: Callable[[str], None] = lambda name: None
) -> EtlOutputs:
    """Run the sales job and publish its four outputs together.

    Each run writes to a new folder in ``folder``, and the tables turn to it only
    once everything in it is complete.  A run that fails raises and leaves all
    four tables as they were.  The files of earlier runs stay, for readers that
    have begun on them.  ``written`` is that of :func:`run_sales_etl`.
    """
    run = uuid.uuid4().hex[:12]
    out = run_sales_etl(spark, sales, f"{folder.rstrip('/')}/run-{run}/sales", written=written)
    try:
        names = publish_sales_tables(spark, out.detail, database, suffix=f"_{run}")
        catalog.replace_tables(spark, database, {t.removesuffix(f"_{run}"): t for t in names})
    except Exception:
        for table, *_ in PUBLISHED_TABLES:
            catalog.drop_table(spark, database, f"{table}_{run}")
        raise
    return out


def published_table_report(spark: SparkSession, database: str) -> DataFrame:
    """Per published table: partitioned?, readable partitions and rows."""
    parts_out = []
    for table, _schema, parts, _suffix in PUBLISHED_TABLES:
        df = spark.table(catalog.qualified(database, table))
        if parts:
            per = df.groupBy(*parts).agg(F.count(F.lit(1)).alias("n"))
            stats = per.agg(F.count(F.lit(1)).alias("partition_count"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"))
        else:
            stats = df.agg(F.lit(0).alias("partition_count"), F.count(F.lit(1)).alias("row_count"))
        parts_out.append(
            stats.select(
                F.lit(table).alias("table_name"),
                F.lit(bool(parts)).alias("is_partitioned"),
                F.col("partition_count").cast("bigint"),
                F.col("row_count").cast("bigint"),
            )
        )
    result = parts_out[0]
    for p in parts_out[1:]:
        result = result.unionByName(p)
    return result


def published_partition_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows of every partition of the published tables, and of those without
    partitions; a key that a table is not partitioned by is NULL."""
    frames = []
    for table, _schema, parts, _suffix in PUBLISHED_TABLES:
        keys = [F.col(k) if k in parts else F.lit(None).cast("string").alias(k) for k in DETAIL_KEYS]
        counts = spark.table(catalog.qualified(database, table)).groupBy(*parts).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(counts.select(F.lit(table).alias("table_name"), *keys, "row_count"))
    return reduce(DataFrame.unionByName, frames)


def inspect_table(spark: SparkSession, database: str, table: str, n: int = 5) -> dict[str, DataFrame]:
    """A table's row count, columns, sample rows and partition listing."""
    from tablemart.operators.reports import row_count
    from tablemart.operators.topk import preview_rows

    df = spark.table(catalog.qualified(database, table))
    out = {
        "row_count": row_count(df),
        "columns": catalog.describe_table(spark, database, table),
        "preview": preview_rows(df, n),
    }
    if catalog.partition_columns(spark, database, table):
        out["partitions"] = catalog.show_partitions(spark, database, table)
    return out


def inspection_summary(spark: SparkSession, database: str, tables: list[str], n: int = 5) -> DataFrame:
    """One row per table: rows, columns, partition columns, registered
    partitions and ``n`` sample rows as JSON."""
    from tablemart.operators.topk import preview_rows

    frames = []
    for table in tables:
        cols = catalog.describe_columns(spark, database, table)
        has_parts = any(c["is_partition"] for c in cols)
        sample = preview_rows(spark.table(catalog.qualified(database, table)), n).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()
        n_parts = catalog.show_partitions(spark, database, table).count() if has_parts else 0
        frames.append(
            spark.table(catalog.qualified(database, table)).agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(cols)).alias("column_count"),
                F.lit(sum(1 for c in cols if c["is_partition"])).alias("partition_column_count"),
                F.lit(n_parts).cast("bigint").alias("partition_count"),
                F.array(*[F.lit(r[0]) for r in sample]).cast("array<string>").alias("sample_rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sales_report(spark: SparkSession, database: str, category: str = "Electronics", k: int = 5) -> dict[str, DataFrame]:
    """The report over the published tables: the three summaries in their
    order, the k largest sales of one category and the k products with the
    most revenue, all read through the catalog."""
    from tablemart.functions.money import money_total
    from tablemart.operators.topk import top_k, top_sales_in_category

    def t(name: str) -> DataFrame:
        return spark.table(catalog.qualified(database, name))

    detail = t("sales_transformed")
    products = detail.groupBy("product_name", "category").agg(
        money_total("price", "quantity").alias("total_revenue"), F.sum("quantity").cast("bigint").alias("total_quantity")
    )
    return {
        "category_stats": t("sales_category_stats").orderBy(F.asc_nulls_first("category")),
        "region_stats": t("sales_region_stats").orderBy(F.asc_nulls_first("region")),
        "category_region_stats": t("sales_category_region_stats")
        .select("category", "region", "sale_count", "total_revenue")
        .orderBy(F.asc_nulls_first("category"), F.asc_nulls_first("region")),
        "top_sales_in_category": top_sales_in_category(detail, category, k),
        "top_products_by_revenue": top_k(products, "total_revenue", ["product_name", "category"], k),
    }


def ranked_report_sections(report: dict[str, DataFrame]) -> DataFrame:
    """All sections of :func:`sales_report` as one frame, ranked within each:
    summaries by their keys, top-k lists by value.  ``quantity`` is the number
    of sales where a summary has no units."""
    amounts = {"top_sales_in_category": "total_sale_amount"}
    quantities = {"region_stats": "sale_count", "category_region_stats": "sale_count", "top_sales_in_category": "quantity"}
    frames = []
    for name, rows in report.items():
        # The category of the top sales is the same for all, so it is left out.
        keys = {"product_name", *DETAIL_KEYS} & set(rows.columns)
        columns = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ("product_name", *DETAIL_KEYS)]
        amount, quantity = F.col(amounts.get(name, "total_revenue")), F.col(quantities.get(name, "total_quantity"))
        by_value = F.when(F.lit(name.startswith("top_")), amount)
        tie = F.struct("price", "quantity") if "price" in rows.columns else F.lit(None).cast("struct<price: double, quantity: int>")
        frames.append(
            rows.select(
                F.lit(name).alias("section"), *columns, amount.alias("amount"), quantity.cast("bigint").alias("quantity"),
                by_value.alias("by_value"), tie.alias("tie"),
            )
        )
    order = [F.desc_nulls_last("by_value"), *[F.asc_nulls_first(c) for c in ("product_name", "category", "tie", "region", "quantity", "amount")]]
    return number_rows(reduce(DataFrame.unionByName, frames), order, "section").select(
        "section", F.col("rank").cast("int"), "product_name", *DETAIL_KEYS, "amount", "quantity"
    )
