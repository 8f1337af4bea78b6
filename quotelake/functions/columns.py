"""Helpers for building column expressions from SQL strings."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | Decimal | date | None


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="SQL expression"`` pairs for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name. Used to roll up partial aggregates."""
    return aliased_exprs(**{name: f"sum({name})" for name in names})


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. Datetimes use TIMESTAMP_NTZ, like all source timestamps."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def is_in(expression: str, values: Sequence[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    return (
        f"({expression} IN ({', '.join(map(literal, values))}))" if values else "false"
    )


def map_codes(
    expression: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None
) -> str:
    """Build a ``CASE`` expression from a small mapping. Unmapped codes and nulls return ``default``."""
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(value)}" for code, value in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(default)} END"


def flag(condition: str) -> str:
    """Return 1 if ``condition`` is true and 0 if false or null, for use as an additive fact measure."""
    return f"IF({condition}, 1, 0)"
