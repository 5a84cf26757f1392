"""Text as one field of a line in a delimited text file.

Such files mark the end of a field and of a line with single characters and a
missing value with ``\\N``.  Where a text itself holds one of these, a backslash
and a letter stand for it, as Hive reads and writes them with ``ESCAPED BY '\\'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a field, a line or a text, and what stands for them.
ESCAPES = {"\n": "\\n", "\r": "\\r", "\u0001": "\\1", "\u0000": "\\0"}


def escape_text(text: Column) -> Column:
    """The text as it is stored; NULL stays NULL."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, stored in ESCAPES.items():
        out = F.replace(out, F.lit(character), F.lit(stored))
    return out


def unescape_text(stored: Column) -> Column:
    """The text that :func:`escape_text` stored."""

    def part(text: Column) -> Column:
        for character, escaped in ESCAPES.items():
            text = F.replace(text, F.lit(escaped), F.lit(character))
        return text

    # Doubled backslashes part the text, so that what follows one is no escape.
    parts = F.transform(F.split(stored, r"\\\\", -1), part)
    return F.when(F.contains(stored, F.lit("\\")), F.array_join(parts, "\\")).otherwise(stored)
