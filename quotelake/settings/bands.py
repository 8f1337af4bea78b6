"""Service levels and acceptance bands, loaded from bundled or user-supplied CSV files."""

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from importlib.resources import files
from pathlib import Path

from quotelake.functions.columns import literal

CONVERSION_RATE = "CONVERSAO"
LOSS_RATE = "PERDA"

# Sentinel ``check_year`` for checks that aren't specific to one year.
ALL_YEARS = 0


@dataclass(frozen=True)
class ServiceLevel:
    """The board's label for a conversion or loss rate in the percentage range (``above``, ``up_to``]."""

    rate: str
    title: str
    above: Decimal
    up_to: Decimal

    def __post_init__(self) -> None:
        if self.above >= self.up_to:
            raise ValueError(
                f"service level {self.title!r} of {self.rate} is empty: ({self.above}, {self.up_to}]"
            )


@dataclass(frozen=True)
class AcceptanceBand:
    """The inclusive range of accepted values for a source data metric."""

    family: str
    check_name: str
    check_year: int
    low: float
    high: float

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(
                f"band of {self.check_name} has its low end {self.low} above its high end {self.high}"
            )


def _read_csv_rows(path: str | None, default_filename: str) -> list[dict[str, str]]:
    file = Path(path) if path else files(__package__) / default_filename
    return list(csv.DictReader(file.read_text(encoding="utf-8-sig").splitlines()))


def load_service_levels(path: str | None = None) -> list[ServiceLevel]:
    """Load service levels from a CSV file, defaulting to those defined by the board."""
    rows = _read_csv_rows(path, "service_levels.csv")
    return [
        ServiceLevel(
            row["rate"], row["title"], Decimal(row["above"]), Decimal(row["up_to"])
        )
        for row in rows
    ]


def load_acceptance_bands(path: str | None = None) -> list[AcceptanceBand]:
    """Load acceptance bands from a CSV file, defaulting to those in the business plan."""
    return [
        AcceptanceBand(
            row["family"],
            row["check_name"],
            int(row["check_year"]),
            float(row["low"]),
            float(row["high"]),
        )
        for row in _read_csv_rows(path, "acceptance_bands.csv")
    ]


def service_level_title(
    levels: Sequence[ServiceLevel], rate: str, count: str, total: str
) -> str:
    """Build a SQL expression for the title of the level containing ``count / total``, or null if none does.

    Thresholds are compared by cross-multiplication, so division rounding can't misclassify a rate
    exactly on a boundary. The few levels are inlined in one CASE expression to avoid a range join.
    """
    branches = [
        f"WHEN 100 * {count} > {level.above} * {total} AND 100 * {count} <= {level.up_to} * {total}"
        f" THEN {literal(level.title)}"
        for level in levels
        if level.rate == rate
    ]
    if not branches:
        raise ValueError(f"no service levels for {rate}")
    return f"CASE {' '.join(branches)} END"
