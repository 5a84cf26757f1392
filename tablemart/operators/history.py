"""Reports on how sales add up and develop: product classes by their share of
revenue, revenue as it was known over time, and a daily forecast."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemart.functions.dates import parse_iso_date
from tablemart.functions.money import money_sum_parts, money_total, money_total_from_parts, round_money
from tablemart.operators.dedupe import latest_versions
from tablemart.operators.ranking import number_rows

# A class holds the products before which less than this part of all revenue is earned.
ABC_CLASSES = ((80, "A"), (95, "B"))
LAST_CLASS = "C"
FORECAST_WEEKS = 8


def _finite(price: str = "price") -> Column:
    return ~F.isnan(price) & (F.abs(price) < float("inf"))


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Products ranked by revenue, with the share of all positive revenue that
    they and those before them bring, and their class.

    Sales without a quantity or a finite price are left out.  A product without
    positive revenue is in the last class.
    """
    usable = sales.where(F.col("quantity").isNotNull() & F.col("price").isNotNull() & _finite())
    revenue = usable.groupBy("product_name").agg(round_money(money_total("price", "quantity")).alias("total_revenue"))
    revenue = revenue.withColumn("positive", F.greatest("total_revenue", F.lit(0.0)).cast("decimal(28,2)"))
    ranked = number_rows(revenue, [F.desc("total_revenue"), F.asc_nulls_first("product_name")], total="positive")
    total = F.lit(ranked.agg(F.sum("positive")).first()[0] or 0).cast("decimal(38,2)")
    label = F.when(F.col("total_revenue") <= 0, LAST_CLASS)
    for percent, name in ABC_CLASSES:
        label = label.when(F.col("total_before") * 100 < total * percent, name)
    share = F.try_divide((F.col("total_before") + F.col("positive")).cast("double"), total.cast("double"))
    return ranked.select(
        "product_name", "total_revenue", F.col("rank").cast("bigint").alias("revenue_rank"), share.alias("cumulative_share"),
        label.otherwise(LAST_CLASS).alias("abc_class"),
    )


def monthly_revenue_as_known(sales: DataFrame) -> DataFrame:
    """Per closing_month and sale_month: sales and revenue as they were known at
    the end of the closing month (UTC), in months in which any row was loaded.

    A sale counts with the last version loaded by then.  So each version adds
    to its sale month when it arrives, and the next one takes that back; the
    running sums of these changes are the result.  Prices that are not finite
    count as missing.
    """
    loaded = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")), "month")
    sold = F.trunc(parse_iso_date("sale_date"), "month")
    version = F.struct("loaded_at", sold.alias("sale_month"), F.when(_finite(), F.col("price")).alias("price"), "quantity")
    # Only the last version of a month is ever seen, so a sale has few of them.
    last = sales.groupBy("sale_id", loaded.alias("month")).agg(F.max_by(version, "loaded_at").alias("v")).select("sale_id", "month", "v.*")
    following = F.lead("month").over(Window.partitionBy("sale_id").orderBy("month"))
    changes = last.withColumn("change", F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(following.alias("month"), F.lit(-1).alias("sign"))))
    changes = changes.select("sale_month", "price", "quantity", F.inline("change")).where("month IS NOT NULL")

    parts = money_sum_parts("price", F.col("quantity") * F.col("sign"))
    doubles = F.when(F.col("price").try_cast("decimal(23,12)").isNull() & (F.col("price") * F.col("quantity")).isNotNull(), F.col("sign"))
    summed = changes.groupBy("sale_month", "month").agg(
        F.sum("sign").alias("sales"), F.sum(F.when((F.col("price") * F.col("quantity")).isNotNull(), F.col("sign"))).alias("amounts"),
        parts["dec_sum"].alias("exact"), parts["dbl_sum"].alias("others"), F.sum(doubles).alias("n_others"),
    )
    closing = sales.select(loaded.alias("closing_month")).distinct()
    # One row per month from the first change on; there are only as many as months squared.
    known = summed.groupBy("sale_month").agg(F.min("month").alias("first"))
    latest = closing.agg(F.max("closing_month")).first()[0]
    months = known.withColumn("month", F.explode(F.sequence("first", F.lit(latest).cast("date"), F.expr("INTERVAL 1 MONTH"))))
    same = months["sale_month"].eqNullSafe(summed["sale_month"]) & (months["month"] == summed["month"])
    grid = months.join(summed, same, "left").select(months["sale_month"], months["month"], "sales", "amounts", "exact", "others", "n_others")
    until = Window.partitionBy("sale_month").orderBy("month")
    running = {c: F.coalesce(F.sum(c).over(until), F.lit(0)) for c in ("sales", "amounts", "exact", "others", "n_others")}
    totals = grid.select("sale_month", "month", *[v.alias(c) for c, v in running.items()])
    revenue = money_total_from_parts(F.col("exact"), F.when(F.col("n_others") > 0, F.col("others")))
    return totals.join(closing, F.col("month") == F.col("closing_month")).where("sales > 0").select(
        "closing_month", "sale_month", F.col("sales").cast("bigint").alias("sale_count"), F.when(F.col("amounts") > 0, revenue).alias("total_revenue")
    )


def forecast_daily_sales(sales: DataFrame, month: datetime.date, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Per category and day of a month: the expected number of sales, and how
    many there were.

    The forecast is the mean of the same weekday over the last ``weeks`` weeks
    before the month, days without sales included, or over the weeks since the
    category's first sale if those are fewer.  Only current versions of sales
    with a valid date count; categories are compared in lower case without
    surrounding spaces, and empty ones are NULL.
    """
    first = month.replace(day=1)
    following = (first + datetime.timedelta(days=32)).replace(day=1)
    name = F.lower(F.trim("category"))
    dated = latest_versions(sales).select(F.when(name != "", name).alias("category"), parse_iso_date("sale_date").alias("day"))
    daily = dated.where(F.col("day") < F.lit(following)).groupBy("category", "day").agg(F.count(F.lit(1)).alias("n"))

    before = F.datediff(F.lit(first), "day")  # days from a sale to the month
    past = daily.where(F.col("day") < F.lit(first)).groupBy("category")
    seen = [F.sum(F.when((before <= 7 * weeks) & (F.weekday("day") == d), F.col("n"))) for d in range(7)]
    history = past.agg(F.array(*[F.coalesce(s, F.lit(0)) for s in seen]).alias("sold"), F.max(before).alias("age"))
    span = F.least(F.lit(weeks), F.ceil(F.col("age") / 7))
    days = F.explode(F.sequence(F.lit(first), F.lit(following - datetime.timedelta(days=1))))
    expected = history.select("category", "sold", span.alias("weeks"), days.alias("day"))
    actual = daily.select(F.col("category").alias("of"), F.col("day").alias("at"), "n")
    joined = expected.join(actual, F.col("category").eqNullSafe(F.col("of")) & (F.col("day") == F.col("at")), "left")
    forecast = F.get("sold", F.weekday("day")) / F.col("weeks")
    return joined.select("category", "day", forecast.alias("forecast"), F.coalesce("n", F.lit(0)).alias("actual"))
