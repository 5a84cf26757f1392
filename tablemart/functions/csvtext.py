"""Splitting and typing of raw CSV lines, as JVM-side column expressions.

A line is split on commas outside double quotes.  A field that starts and
ends with a double quote loses those quotes, and a doubled quote inside it
becomes one quote.  Numeric fields accept surrounding spaces but otherwise
only plain ASCII numbers; anything else, or a value out of range, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a comma, then one of
#   a quoted field (doubled quotes allowed inside) and any text after its
#   closing quote up to the next comma;
#   an unterminated quoted field, which runs to the end of the line;
#   a run of non-comma characters.
# The line is matched with a comma put in front, so every field, even an
# empty first one, has its own non-empty match.  The quoted part is a possessive
# repetition, which Java's regex engine runs as a loop: it never goes back into a
# doubled quote, and neither long fields nor many quotes make it recurse.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = rf',("{_QUOTED_TEXT}"[^,]*+|"{_QUOTED_TEXT}\z|[^,]*+)'
_TERMINATED = rf'\A"{_QUOTED_TEXT}"'
# Groups of a terminated quoted field: the quoted text, then the text after it.
_QUOTED_PARTS = rf'(?s)\A"({_QUOTED_TEXT})"(.*)\z'

# The end is \z, as $ would allow a line break behind the number.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TEXT = "NaN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_csv_fields(line: Column | str) -> Column:
    """ARRAY<STRING> of the raw fields of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), 1)


def unquote_field(field: Column) -> Column:
    """Value of a raw field: a quoted part loses its quotes and has its doubled
    quotes undoubled; text after the closing quote is kept as written; an
    unterminated quoted field keeps everything after its opening quote."""
    quoted_part = F.regexp_extract(field, _QUOTED_PARTS, 1)
    after_quote = F.regexp_extract(field, _QUOTED_PARTS, 2)
    terminated = F.concat(F.regexp_replace(quoted_part, '""', '"'), after_quote)
    unterminated = F.regexp_replace(F.substring(field, F.lit(2), F.length(field)), '""', '"')
    return (
        F.when(~field.startswith('"'), field)
        .when(field.rlike(_TERMINATED), terminated)
        .otherwise(unterminated)
    )


def csv_fields(line: Column | str) -> Column:
    """ARRAY<STRING> of the unquoted field values of a CSV line."""
    return F.transform(split_csv_fields(line), unquote_field)


def empty_to_null(field: Column) -> Column:
    return F.when(field != "", field)


def parse_integer_text(field: Column, type_name: str = "bigint") -> Column:
    """Optional sign and ASCII digits, surrounding spaces ignored; else NULL."""
    t = F.trim(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def parse_decimal_text(field: Column) -> Column:
    """Plain decimal number with optional fraction and exponent, or ``NaN``.

    Surrounding spaces are ignored; infinities (out of range) give NULL.
    """
    t = F.trim(field)
    value = F.when(t == NAN_TEXT, F.lit(float("nan"))).when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.abs(value).eqNullSafe(F.lit(float("inf"))), value)
