"""Partition specs such as ``year=2024,month=3``.

A spec is valid when it names exactly the table's partition keys, once each,
in any order; key case and surrounding spaces are ignored; each value is an
integer, optionally in single quotes.  Anything else is rejected, so a spec
can never smuggle SQL (``year=2024 OR 1=1``) into a statement.

Two forms share these rules: :func:`parse_spec` checks one spec given as a
parameter, and :func:`spec_columns` checks a column of specs inside a job.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemart.functions.csvtext import INTEGER_PATTERN

_INT = re.compile(r"[+-]?[0-9]+")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_SPACES = " \t"


class InvalidPartitionSpec(ValueError):
    """Raised when a partition spec does not name exactly the table's keys."""


def _value(text: str) -> int | None:
    v = text.strip(_SPACES)
    if len(v) >= 2 and v[0] == "'" and v[-1] == "'":
        v = v[1:-1]
    if not _INT.fullmatch(v):
        return None
    n = int(v)
    return n if _INT_MIN <= n <= _INT_MAX else None


def parse_spec(spec: str | Mapping[str, object], keys: Sequence[str] = ("year", "month")) -> dict[str, int]:
    """Validate a spec and return ``{key: int value}`` in the order of ``keys``."""
    wanted = [k.lower() for k in keys]
    if isinstance(spec, Mapping):
        items = [(str(k), str(v)) for k, v in spec.items()]
    else:
        if spec is None:
            raise InvalidPartitionSpec("partition spec is NULL")
        items = []
        for part in str(spec).split(","):
            if "=" not in part:
                raise InvalidPartitionSpec(f"not key=value: {part!r}")
            k, v = part.split("=", 1)
            items.append((k, v))
    found: dict[str, int] = {}
    for k, v in items:
        key = k.strip(_SPACES).lower()
        if key not in wanted:
            raise InvalidPartitionSpec(f"unknown partition key {k.strip()!r}; expected {wanted}")
        if key in found:
            raise InvalidPartitionSpec(f"partition key {key!r} given twice")
        n = _value(v)
        if n is None:
            raise InvalidPartitionSpec(f"partition value for {key!r} is not an integer: {v!r}")
        found[key] = n
    missing = [k for k in wanted if k not in found]
    if missing:
        raise InvalidPartitionSpec(f"partition spec misses {missing}")
    return {k: found[k] for k in wanted}


def spec_columns(spec: Column | str, keys: Sequence[str] = ("year", "month")) -> dict[str, Column]:
    """Column form of :func:`parse_spec`.

    Returns ``{"valid": BOOLEAN, key: INT or NULL, ...}``; the key columns are
    NULL whenever the spec is invalid.
    """
    s = F.col(spec) if isinstance(spec, str) else spec
    parts = F.split(s, ",", -1)
    pairs = F.transform(
        parts,
        lambda p: F.struct(
            F.lower(F.trim(F.substring_index(p, "=", 1), F.lit(_SPACES))).alias("k"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("v"),
        ),
    )

    def value_of(v: Column) -> Column:
        t = F.trim(v, F.lit(_SPACES))
        unq = F.when(t.rlike(r"(?s)\A'.*'\z") & (F.length(t) >= 2), F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)
        return F.when(unq.rlike(INTEGER_PATTERN), unq.try_cast("int"))

    typed = F.transform(pairs, lambda e: F.struct(e["k"].alias("k"), value_of(e["v"]).alias("n")))
    wanted = [k.lower() for k in keys]
    all_known = F.forall(typed, lambda e: e["k"].isin(*wanted) & e["n"].isNotNull())
    each_once = F.size(typed) == len(wanted)
    distinct = F.size(F.array_distinct(F.transform(typed, lambda e: e["k"]))) == len(wanted)
    valid = F.coalesce(s.isNotNull() & all_known & each_once & distinct, F.lit(False))
    out: dict[str, Column] = {"valid": valid}
    for k in wanted:
        out[k] = F.when(valid, F.get(F.filter(typed, _key_is(k)), 0)["n"])
    return out


def _key_is(key: str):
    return lambda e: e["k"] == F.lit(key)


def spec_predicate(values: Mapping[str, object]) -> Column:
    """Conjunction of equalities for an already validated spec."""
    cond = F.lit(True)
    for k, v in values.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def render_spec(values: Mapping[str, object]) -> str:
    """``PARTITION`` clause body: quoted identifiers and integer literals."""
    parts = []
    for k, v in values.items():
        if not isinstance(v, int) or isinstance(v, bool):
            raise InvalidPartitionSpec(f"partition value for {k!r} must be an int, got {v!r}")
        parts.append(f"`{k.replace('`', '``')}` = {int(v)}")
    return ", ".join(parts)
