"""Sale amounts, price bands and rounding of money values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands on the unit price: (lower bound, label), checked from the top;
# a price below every bound, or a NULL price, gets the default label.
DEFAULT_PRICE_BANDS: tuple[tuple[float, str], ...] = ((500.0, "Expensive"), (100.0, "Medium"))
DEFAULT_PRICE_LABEL = "Cheap"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Unrounded ``price * quantity`` as DOUBLE; NULL when either side is NULL."""
    return _col(price) * _col(quantity).cast("double")


def price_band(
    price: Column | str = "price",
    bands: Sequence[tuple[float, str]] = DEFAULT_PRICE_BANDS,
    default: str = DEFAULT_PRICE_LABEL,
) -> Column:
    """Label of the first band whose lower bound the price reaches.

    Spark orders NaN above every number, so a NaN price lands in the top band;
    a NULL price matches no comparison and gets ``default``.
    """
    p = _col(price)
    ordered = sorted(bands, key=lambda b: b[0], reverse=True)
    expr = None
    for bound, label in ordered:
        cond = p >= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def round_money(value: Column | str, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals (Spark's ``round``); NaN stays NaN."""
    return F.round(_col(value), scale)


# Money is summed as exact decimals: the total of a group then does not depend
# on how its rows are partitioned or ordered, and half cents round the way the
# prices read (9509.783 * 3615 is 34377865.545, so 34377865.55), not the way a
# binary product happens to fall.  A price counts to twelve decimals.  Values that
# no such decimal holds (NaN, infinities, 1e11 and above) are summed as doubles
# and added to the exact sum, so every value counts once.
MONEY_DECIMAL = "decimal(23,12)"


def money_sum_parts(value: Column | str, times: Column | str | None = None) -> dict[str, Column]:
    """Mergeable aggregate parts of a money column: sum of the values that are
    exact decimals, sum of all others, and count of non-NULL values.

    With ``times``, a column of whole numbers, each value is multiplied by it
    exactly; rounding the product first could lose half a cent.
    """
    v = _col(value)
    exact = v.try_cast(MONEY_DECIMAL)
    if times is not None:
        v, exact = sale_amount(v, times), exact * _col(times).cast("int")
    return {"dec_sum": F.sum(exact), "dbl_sum": F.sum(F.when(exact.isNull(), v)), "n": F.count(v)}


def money_total(value: Column | str, times: Column | str | None = None, scale: int = 2) -> Column:
    """Aggregate: sum rounded half up to ``scale`` decimals, NULL for no value."""
    p = money_sum_parts(value, times)
    return money_total_from_parts(p["dec_sum"], p["dbl_sum"], scale)


def money_mean(value: Column | str, times: Column | str | None = None, scale: int = 2) -> Column:
    """Aggregate: average of the non-NULL values, rounded half up."""
    p = money_sum_parts(value, times)
    return money_mean_from_parts(p["dec_sum"], p["dbl_sum"], p["n"], scale)


def _with_doubles(dec_sum: Column, dbl_sum: Column) -> Column:
    return dbl_sum + F.coalesce(dec_sum.cast("double"), F.lit(0.0))


def money_total_from_parts(dec_sum: Column, dbl_sum: Column, scale: int = 2) -> Column:
    exact = F.round(dec_sum, scale).cast("double")
    return F.when(dbl_sum.isNull(), exact).otherwise(_with_doubles(dec_sum, dbl_sum))


def money_mean_from_parts(dec_sum: Column, dbl_sum: Column, n: Column, scale: int = 2) -> Column:
    exact = F.round(F.try_divide(dec_sum, n), scale).cast("double")
    return F.when(dbl_sum.isNull(), exact).otherwise(_with_doubles(dec_sum, dbl_sum) / n)
