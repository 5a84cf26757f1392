"""Column expressions: every function returns a ``pyspark.sql.Column`` built
from built-in Spark functions, so it stays inside whole-stage code generation."""

from tablemart.functions.dates import is_iso_date, parse_iso_date
from tablemart.functions.money import DEFAULT_PRICE_BANDS, price_band, round_money, sale_amount

__all__ = [
    "DEFAULT_PRICE_BANDS",
    "is_iso_date",
    "parse_iso_date",
    "price_band",
    "round_money",
    "sale_amount",
]
