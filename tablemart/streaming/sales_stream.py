"""Streaming jobs over arriving sales files.

Sources are folders that receive new Parquet files; the file source records
in its checkpoint which files each micro-batch took, so a restart resumes
exactly after the last committed batch, whatever the files' timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemart import schemas
from tablemart.functions.money import money_sum_parts, money_total_from_parts
from tablemart.operators.enrich import enrich_sales, published_detail
from tablemart.sources import landed

# The file source passes over files much older than the newest one it has seen.
# Files can land late by any time, so no age is too old.
NO_MAX_AGE = {"maxFileAge": "36500d"}

LANDED_LINES_SCHEMA = "line_id BIGINT, file_path STRING, line_no INT, line STRING, landed_at TIMESTAMP"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.SALE_ROWS).options(**NO_MAX_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def start_sales_etl_stream(
    spark: SparkSession,
    source: str,
    detail: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    cluster: bool = True,
    spread: int = 8,
) -> StreamingQuery:
    """Enrich arriving sales rows and append them to the partitioned detail.

    With ``cluster`` each micro-batch is hash-distributed on the folder keys and
    on one of ``spread`` groups of sales first, so it adds at most that many
    files per folder, and a folder with very many rows is written by several
    tasks.  The file sink commits each batch's files in its own log,
    so a batch re-run after a failure never leaves duplicate rows for readers.
    """
    rows = published_detail(enrich_sales(sales_stream(spark, source, max_files_per_trigger)))
    if cluster:
        rows = rows.repartition("category", "region", F.pmod(F.hash("product_name", "sale_date"), F.lit(spread)))
    writer = (
        rows.writeStream.format("json")
        .partitionBy("category", "region")
        .option("path", detail)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def pair_totals_stream(rows: DataFrame) -> DataFrame:
    """Running sale count and mergeable revenue parts per (category, region)."""
    amount = money_sum_parts("price", "quantity")
    return rows.groupBy("category", "region").agg(
        F.count(F.lit(1)).alias("sale_count"), *[c.alias(f"revenue_{k}") for k, c in amount.items()]
    )


def start_pair_totals_stream(
    spark: SparkSession,
    source: str,
    totals: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain pair totals in the checkpointed state store and publish the
    full, rounded totals after every micro-batch.

    State holds one row per pair, however many sales arrive.  Each batch
    replaces the published folder, so a re-run batch publishes the same
    totals again.
    """
    agg = pair_totals_stream(sales_stream(spark, source, max_files_per_trigger))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        out = batch.select(
            "category",
            "region",
            F.col("sale_count").cast("bigint"),
            money_total_from_parts(F.col("revenue_dec_sum"), F.col("revenue_dbl_sum")).alias("total_revenue"),
        )
        out.write.mode("overwrite").parquet(totals)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def read_pair_totals(spark: SparkSession, totals: str) -> DataFrame:
    return spark.read.schema(
        "category STRING, region STRING, sale_count BIGINT, total_revenue DOUBLE"
    ).parquet(totals)


def start_landed_ingest_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse and classify arriving landed lines; write good rows and the
    quarantine per micro-batch under ``<output>/batch=<id>/status=...``.

    A batch re-run after a failure takes the same files (the offsets are
    logged before it runs) and overwrites its own folder, so every file's
    lines are stored exactly once.
    """
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA).options(**NO_MAX_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed.ingest_landed_lines(batch, f"{output.rstrip('/')}/batch={batch_id}", mode="overwrite")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def _ingested(spark: SparkSession, output: str) -> DataFrame:
    schema = "batch BIGINT, " + landed._INGESTED_SCHEMA
    return spark.read.schema(schema).option("basePath", output).parquet(output)


def read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Every parsed data line ingested so far (good and quarantined)."""
    return _ingested(spark, output).select(
        "file_path", "line_no", "id", "product_name", "category", "price", "quantity", "sale_date", "region"
    )


def read_ingested_quarantine(spark: SparkSession, output: str) -> DataFrame:
    df = _ingested(spark, output)
    return df.where(F.col("status") == landed.QUARANTINED).select("file_path", "line_no", "line", "reason")
