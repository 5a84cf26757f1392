"""Year/month partitioned tables: seeding, and applying a log of load requests.

A load request names a target table, a partition spec, a staged file and
whether to overwrite.  Applied one by one, a long request log would mean one
Spark job per request.  Instead the log is planned declaratively:

* each request is validated (known target, spec naming exactly the table's
  partition keys) with column expressions;
* the rows it loads are counted by joining the log with per-file row counts;
* the row count of its partition right after it is a running sum that
  restarts at every overwrite: a segmented prefix sum over the requests of a
  partition in request order.  It is computed in two levels so that a hot
  partition does not end up in one task: running sums inside time chunks,
  then a running carry across the (few) chunks of each partition;
* the final content of a partition is the staged rows of the requests from
  its last overwrite on (or all of them, added to what the table held, when
  it had no overwrite).

The writes then take one job per target table in the usual case: one
dynamic partition overwrite for every partition whose final content is made
of staged rows alone (it saw an overwrite, or held nothing before), an
append only for partitions that keep earlier rows, and registration of
partitions left without rows.  The target tables are written concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.functions.specs import spec_columns
from tablemart.operators import catalog
from tablemart.operators.partitions import (
    add_partitions,
    append_rows,
    empty_partitions,
    overwrite_partitions,
    table_rows,
)
from tablemart.session import ensure_checkpoint_dir

PARTITION_KEYS = ("year", "month")


def create_monthly_table(
    spark: SparkSession, database: str, table: str, storage: str = "parquet", if_exists: str = "replace", **kw
) -> str:
    """The year/month table: id, product, amount, sale_date / year, month."""
    return catalog.create_table(
        spark,
        database,
        table,
        schemas.MONTHLY_DATA_DDL,
        schemas.MONTHLY_PARTITIONS_DDL,
        storage=storage,
        if_exists=if_exists,
        **kw,
    )


def seed_monthly_table(spark: SparkSession, database: str, table: str, rows: DataFrame) -> DataFrame:
    """Ensure the table exists (kept with its rows when present), replace
    each (year, month) partition present in ``rows`` with exactly its rows,
    leave other partitions alone, and read the table back ordered by id."""
    create_monthly_table(spark, database, table, if_exists="keep")
    overwrite_partitions(spark, database, table, rows)
    return table_rows(spark, database, table).orderBy(F.asc_nulls_first("id"))


def fill_by_partition(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Insert rows, each into the partition its year and month name."""
    append_rows(spark, database, table, rows)


def _targets_frame(spark: SparkSession, targets: Mapping[tuple[str, str], str]) -> DataFrame:
    rows = [(db.strip().lower(), t.strip().lower(), phys) for (db, t), phys in targets.items()]
    return spark.createDataFrame(rows, "db_key STRING, table_key STRING, target STRING")


REQUEST_ORDER = ("requested_at", "request_id")
PARTITION = ("target", "year", "month")


def plan_partition_loads(
    spark: SparkSession,
    requests: DataFrame,
    files: DataFrame,
    targets: Mapping[tuple[str, str], str],
    existing_counts: DataFrame | None = None,
    chunk: str = "hour",
) -> DataFrame:
    """Decide every request of a log (see the module docstring).

    ``targets`` maps (database, table), compared lower-case and trimmed, to
    the physical ``db.table`` it stands for; a request for any other name is
    rejected.  ``existing_counts`` (target, year, month, n) holds the rows
    already in the target partitions.  Requests apply in ``requested_at``
    order, ties by ``request_id``; a NULL ``overwrite`` appends.

    Returns one row per request: request_id, requested_at, file_path,
    status, db_key, table_key, target, year, month, is_overwrite,
    rows_loaded and partition_rows (the last five NULL when rejected).
    """
    spec = spec_columns("spec", PARTITION_KEYS)
    # The target list is a parameter with one row per configured table.
    tgt = F.broadcast(_targets_frame(spark, targets))
    req = requests.select(
        "request_id",
        "requested_at",
        F.lower(F.trim("database")).alias("db_key"),
        F.lower(F.trim("table_name")).alias("table_key"),
        "file_path",
        F.coalesce(F.col("overwrite"), F.lit(False)).alias("is_overwrite"),
        spec["valid"].alias("spec_ok"),
        spec["year"].alias("year"),
        spec["month"].alias("month"),
    ).join(tgt, ["db_key", "table_key"], "left")
    req = req.withColumn("accepted", F.col("target").isNotNull() & F.col("spec_ok"))

    file_rows = files.groupBy("file_path").agg(F.count(F.lit(1)).alias("file_rows"))
    acc = (
        req.where("accepted")
        .join(file_rows, "file_path", "left")
        .withColumn("rows_loaded", F.coalesce(F.col("file_rows"), F.lit(0)).cast("bigint"))
        .withColumn("_chunk", F.date_trunc(chunk, "requested_at"))
    )

    # Level 1: running sums inside each (partition, time chunk).
    part = list(PARTITION)
    order = [F.col(c) for c in REQUEST_ORDER]
    running = Window.partitionBy(*part, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    acc = acc.withColumn("_cum", F.sum("rows_loaded").over(running)).withColumn(
        "_ow_base",
        F.last(F.when(F.col("is_overwrite"), F.col("_cum") - F.col("rows_loaded")), ignorenulls=True).over(running),
    )

    # Level 2: carry into each chunk the partition's row count at its start.
    last_in_chunk = F.max_by(F.struct("_cum", "_ow_base"), F.struct(*order))
    chunks = acc.groupBy(*part, "_chunk").agg(
        F.sum("rows_loaded").alias("_total"),
        F.max(F.col("is_overwrite").cast("int")).alias("_has_ow"),
        last_in_chunk.alias("_last"),
    )
    chunks = chunks.withColumn("_tail", F.when(F.col("_has_ow") == 1, F.col("_last._cum") - F.col("_last._ow_base")))
    if existing_counts is not None:
        chunks = chunks.join(existing_counts.select(*part, F.col("n").alias("_base")), part, "left").withColumn(
            "_base", F.coalesce("_base", F.lit(0))
        )
    else:
        chunks = chunks.withColumn("_base", F.lit(0).cast("bigint"))
    by_chunk = Window.partitionBy(*part).orderBy("_chunk")
    chunks = chunks.withColumn("_cum_total", F.sum("_total").over(by_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    prev_total = F.coalesce(F.sum("_total").over(before), F.lit(0))
    last_ow = F.last(F.when(F.col("_has_ow") == 1, F.col("_tail") - F.col("_cum_total")), ignorenulls=True).over(before)
    chunks = chunks.withColumn(
        "_carry", F.when(last_ow.isNotNull(), last_ow + prev_total).otherwise(F.col("_base") + prev_total)
    ).select(*part, "_chunk", "_carry")

    acc = acc.join(chunks, part + ["_chunk"], "inner").withColumn(
        "partition_rows",
        F.when(F.col("_ow_base").isNotNull(), F.col("_cum") - F.col("_ow_base")).otherwise(F.col("_carry") + F.col("_cum")),
    )
    # Accepted requests carry every column already; the rejected ones are
    # added back by a union, so the log is never joined with itself.
    out_cols = ["request_id", "requested_at", "file_path", "db_key", "table_key"]
    applied = acc.select(
        *out_cols,
        F.lit("applied").alias("status"),
        "target",
        "year",
        "month",
        "is_overwrite",
        "rows_loaded",
        F.col("partition_rows").cast("bigint"),
    )
    rejected = req.where(~F.col("accepted")).select(
        *out_cols,
        F.lit("rejected").alias("status"),
        F.lit(None).cast("string").alias("target"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"),
        F.lit(None).cast("boolean").alias("is_overwrite"),
        F.lit(None).cast("bigint").alias("rows_loaded"),
        F.lit(None).cast("bigint").alias("partition_rows"),
    )
    return applied.unionByName(rejected).select(
        "request_id",
        "requested_at",
        "file_path",
        "status",
        "db_key",
        "table_key",
        "target",
        "year",
        "month",
        "is_overwrite",
        "rows_loaded",
        "partition_rows",
    )


def touched_partitions(decisions: DataFrame) -> DataFrame:
    """Per partition an accepted request loaded into: the order key of the
    last overwrite (NULL when none), the final row count, and ``replace``:
    whether the staged rows alone make up its final content, which holds when
    it was overwritten or held no rows before the log."""
    order = F.struct(*[F.col(c) for c in REQUEST_ORDER])
    touched = (
        decisions.where(F.col("status") == "applied")
        .groupBy(*PARTITION)
        .agg(
            F.max(F.when(F.col("is_overwrite"), order)).alias("final_overwrite"),
            F.max_by("partition_rows", order).alias("final_rows"),
            F.sum("rows_loaded").alias("_loaded"),
        )
    )
    overwritten = F.col("final_overwrite").isNotNull()
    was_empty = (F.col("final_rows") - F.col("_loaded")) == 0
    return touched.select(
        *PARTITION, "final_overwrite", "final_rows", overwritten.alias("overwritten"), (overwritten | was_empty).alias("replace")
    )


def live_rows(decisions: DataFrame, touched: DataFrame, files: DataFrame) -> DataFrame:
    """Staged rows that form the final content: those of the requests from
    each partition's last overwrite on (all of them when none overwrote)."""
    order = F.struct(*[F.col(c) for c in REQUEST_ORDER])
    live = (
        decisions.where(F.col("status") == "applied")
        .join(touched.select(*PARTITION, "final_overwrite", "replace"), list(PARTITION))
        .where(F.col("final_overwrite").isNull() | (order >= F.col("final_overwrite")))
        .select("file_path", *PARTITION, "replace")
    )
    return live.join(files, "file_path").select(*PARTITION, "replace", *[f.name for f in schemas.MONTHLY_DATA.fields])


def existing_partition_counts(spark: SparkSession, targets: Mapping[tuple[str, str], str]) -> DataFrame:
    frames = [
        spark.table(phys).groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("n")).withColumn("target", F.lit(phys))
        for phys in sorted(set(targets.values()))
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("target", *PARTITION_KEYS, "n")


def standing_loads(loads: DataFrame) -> DataFrame:
    """The loads of an empty monthly table whose rows are still stored at the end.

    Loads apply by ``requested_at``, then ``request_id``.  An overwrite undoes
    all earlier loads of its partition, so what remains is the last overwrite
    and the appends after it.
    """
    order = F.struct("requested_at", "request_id")
    last = loads.where("overwrite").groupBy(*PARTITION_KEYS).agg(F.max(order).alias("last_overwrite"))
    joined = loads.join(last, list(PARTITION_KEYS), "left")
    return joined.where(F.col("last_overwrite").isNull() | (order >= F.col("last_overwrite"))).drop("last_overwrite")


def rows_after_loads(loads: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of an empty monthly table after a log of whole-file loads; a file
    without rows adds none."""
    live = standing_loads(loads).select("file_path", *PARTITION_KEYS)
    return live.join(files, "file_path").select(*[f.name for f in schemas.MONTHLY.fields])


def double_loaded_files(loads: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose rows are stored more than once, as several loads of them
    stand: these loads, their partitions and the rows beyond one copy."""
    standing = standing_loads(loads).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("standing_loads"),
        F.sort_array(F.collect_list("request_id")).alias("request_ids"),
        F.count_distinct(*PARTITION_KEYS).alias("partition_count"),
    )
    sizes = files.groupBy("file_path").agg(F.count(F.lit(1)).alias("file_rows"))
    repeated = standing.where("standing_loads > 1").join(sizes, "file_path")
    return repeated.withColumn("surplus_rows", F.col("file_rows") * (F.col("standing_loads") - 1))


def _split_name(phys: str) -> tuple[str, str]:
    db, table = phys.split("`.`")
    return db.lstrip("`"), table.rstrip("`")


def _write_target(spark: SparkSession, phys: str, parts: list, live: DataFrame) -> None:
    db, table = _split_name(phys)
    rows = live.where(F.col("target") == phys)
    if any(r.replace and r.final_rows for r in parts):
        overwrite_partitions(spark, db, table, rows.where(F.col("replace")))
    if any(not r.replace and r.final_rows for r in parts):
        append_rows(spark, db, table, rows.where(~F.col("replace")))
    add_partitions(spark, db, table, [{"year": r.year, "month": r.month} for r in parts])
    emptied = [{"year": r.year, "month": r.month} for r in parts if r.overwritten and not r.final_rows]
    empty_partitions(spark, db, table, emptied)


def apply_partition_loads(
    spark: SparkSession,
    requests: DataFrame,
    files: DataFrame,
    targets: Mapping[tuple[str, str], str],
) -> DataFrame:
    """Apply a request log to the target tables; return the per-request
    decisions (status, partition and row counts), already materialized.

    The decisions are checkpointed first: the row counts start from the
    tables' current content, and the writes then read only the checkpoint
    and the staged files, which are never moved or deleted.  The target
    tables are written concurrently, each in at most two jobs.
    """
    ensure_checkpoint_dir(spark)
    decisions = plan_partition_loads(spark, requests, files, targets, existing_partition_counts(spark, targets))
    decisions = decisions.checkpoint(eager=True)
    touched = touched_partitions(decisions)
    # One row per touched partition (table metadata, not data rows).
    parts = touched.collect()
    live = live_rows(decisions, touched, files)
    by_target: dict[str, list] = {}
    for r in parts:
        by_target.setdefault(r.target, []).append(r)
    with ThreadPoolExecutor(max_workers=max(1, len(by_target))) as pool:
        futures = [pool.submit(_write_target, spark, phys, ps, live) for phys, ps in sorted(by_target.items())]
        for f in futures:
            f.result()
    return decisions
