"""Landed sales CSV lines: parse into typed records, or quarantine.

The input is one row per physical line (``file_path``, ``line_no``, ``line``).
Line 1 of every file is a header and is skipped whatever it says; empty lines
are skipped too.  Fields map by position to the sales schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemart.functions.csvtext import csv_fields, empty_to_null, parse_decimal_text, parse_integer_text
from tablemart.functions.dates import is_iso_date

CSV_FIELD_COUNT = 7
TEXT_FIELDS = ("product_name", "category", "sale_date", "region")


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers (line 1 of each file) and empty lines."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def _typed(fields: Column) -> dict[str, Column]:
    f = [empty_to_null(F.get(fields, i)) for i in range(CSV_FIELD_COUNT)]
    return {
        "id": parse_integer_text(f[0], "bigint"),
        "product_name": f[1],
        "category": f[2],
        "price": parse_decimal_text(f[3]),
        "quantity": parse_integer_text(f[4], "int"),
        "sale_date": f[5],
        "region": f[6],
    }


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """One typed record per data line, bad fields NULL, repeats kept."""
    typed = _typed(F.col("_fields"))
    return (
        data_lines(lines)
        .select("file_path", "line_no", csv_fields("line").alias("_fields"))
        .select("file_path", "line_no", *[c.alias(n) for n, c in typed.items()])
    )


def bad_line_reason(fields: Column) -> Column:
    """First failing check of a data line, or NULL for a clean line.

    A numeric field that holds only spaces is not empty, so it is a bad number.
    """
    raw = [F.get(fields, i) for i in range(CSV_FIELD_COUNT)]
    id_raw, price_raw, qty_raw, date_raw = raw[0], raw[3], raw[4], raw[5]

    def bad_number(text: Column, parsed: Column) -> Column:
        return (text != "") & parsed.isNull()

    number_bad = (
        bad_number(id_raw, parse_integer_text(id_raw, "bigint"))
        | bad_number(price_raw, parse_decimal_text(price_raw))
        | bad_number(qty_raw, parse_integer_text(qty_raw, "int"))
    )
    return (
        F.when(F.size(fields) != CSV_FIELD_COUNT, F.lit("field_count"))
        .when(id_raw == "", F.lit("missing_id"))
        .when(number_bad, F.lit("bad_number"))
        .when((date_raw != "") & ~is_iso_date(date_raw), F.lit("bad_date"))
    )


def classify_landed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their typed fields and ``reason`` (NULL when clean)."""
    typed = _typed(F.col("_fields"))
    return (
        data_lines(lines)
        .select("file_path", "line_no", "line", csv_fields("line").alias("_fields"))
        .select(
            "file_path",
            "line_no",
            "line",
            *[c.alias(n) for n, c in typed.items()],
            bad_line_reason(F.col("_fields")).alias("reason"),
        )
    )


def quarantine_landed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse cleanly, with the reason."""
    return classify_landed_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason"
    )


def clean_landed_records(lines: DataFrame) -> DataFrame:
    """Typed records of the lines that pass every check."""
    return classify_landed_lines(lines).where(F.col("reason").isNull()).drop("line", "reason")


QUARANTINE_SCHEMA = "file_path STRING, line_no INT, line STRING, reason STRING"
GOOD, QUARANTINED = "good", "quarantine"


def ingest_landed_lines(lines: DataFrame, output: str, mode: str = "overwrite") -> dict[str, str]:
    """Classify landed lines once and write good rows and quarantined lines
    in one pass, under ``<output>/status=good`` and ``status=quarantine``.

    Returns the base folder; read the two parts with :func:`read_good` and
    :func:`read_quarantine`.
    """
    from tablemart.sources.files import write_files

    classified = classify_landed_lines(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(GOOD)).otherwise(F.lit(QUARANTINED))
    )
    write_files(classified, output, fmt="parquet", mode=mode, partition_by=["status"])
    return {"output": output}


def read_good(spark, output: str) -> DataFrame:
    """Typed good rows written by :func:`ingest_landed_lines`."""
    df = spark.read.schema(_INGESTED_SCHEMA).option("basePath", output).parquet(output)
    return df.where(F.col("status") == GOOD).drop("line", "reason", "status")


def read_quarantine(spark, output: str) -> DataFrame:
    """Quarantined lines with their reason."""
    df = spark.read.schema(_INGESTED_SCHEMA).option("basePath", output).parquet(output)
    return df.where(F.col("status") == QUARANTINED).select("file_path", "line_no", "line", "reason")


_INGESTED_SCHEMA = (
    "file_path STRING, line_no INT, line STRING, id BIGINT, product_name STRING, category STRING, "
    "price DOUBLE, quantity INT, sale_date STRING, region STRING, reason STRING, status STRING"
)
