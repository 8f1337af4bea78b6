"""Dimension key expressions. Fact foreign keys are never null: missing values map to a special member."""

from quotelake.domain import UNKNOWN_KEY, UNREGISTERED_PARTNER_KEY

# Gross value bands for board reports: key, label, lower bound (exclusive) and upper bound (inclusive).
VALUE_BANDS = (
    (1, "Até R$ 20 mil", 0, 20_000),
    (2, "R$ 20 a 70 mil", 20_000, 70_000),
    (3, "R$ 70 a 200 mil", 70_000, 200_000),
    (4, "R$ 200 a 400 mil", 200_000, 400_000),
    (5, "Acima de R$ 400 mil", 400_000, 1_000_000_000_000),
)


def dimension_key(source_id: str) -> str:
    """Return the source id as a dimension key, or ``UNKNOWN_KEY`` if null."""
    return f"coalesce({source_id}, {UNKNOWN_KEY})"


def partner_key(
    partner_id: str = "partner_id", noted_name: str = "free_text_partner"
) -> str:
    """Return the partner id, falling back to ``UNREGISTERED_PARTNER_KEY`` for a free-text name, then ``UNKNOWN_KEY``."""
    return f"coalesce({partner_id}, IF({noted_name} IS NULL, {UNKNOWN_KEY}, {UNREGISTERED_PARTNER_KEY}))"


def value_band_key(amount: str) -> str:
    """Return the value band key for an amount, or ``UNKNOWN_KEY`` if it is null or not positive."""
    branches = " ".join(
        f"WHEN {amount} > {lower} THEN {key}"
        for key, _, lower, _ in reversed(VALUE_BANDS)
    )
    return f"CASE {branches} ELSE {UNKNOWN_KEY} END"
