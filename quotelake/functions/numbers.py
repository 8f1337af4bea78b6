"""Exact monetary arithmetic, safe division, and Brazilian number parsing and formatting."""

MONEY = "DECIMAL(14, 2)"
MONEY_TOTAL = "DECIMAL(24, 2)"

_PLAIN_NUMBER = r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"


def to_money_total(amount: str) -> str:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL})"


def total(amount: str, where: str | None = None) -> str:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if none match."""
    return to_money_total(
        f"sum({amount})" if where is None else f"sum(IF({where}, {amount}, NULL))"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def fraction_where(condition: str, base_filter: str = "true") -> str:
    """Return the fraction of rows matching ``base_filter`` that satisfy ``condition``; null if the base is empty."""
    return safe_divide(
        f"count_if(({base_filter}) AND ({condition}))", f"count_if({base_filter})"
    )


def mean(value: str, where: str = "true") -> str:
    """Average the non-null values matching ``where``. The sum is exact, so row order does not affect the result."""
    filtered_value = f"IF({where}, {value}, NULL)"
    return safe_divide(f"sum({filtered_value})", f"count({filtered_value})")


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Divide two counts or amounts, rounding half away from zero. A zero denominator returns null.

    Integer division truncates to one digit beyond ``scale``, which avoids double rounding and
    ensures that ties round correctly.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_quotient = f"(CAST({numerator} AS DECIMAL(28, 2)) * {scale_factor}) DIV nullif({denominator}, 0)"
    return f"CAST(CAST({scaled_quotient} AS DECIMAL(20, 0)) / {scale_factor} AS DECIMAL({precision}, {scale}))"


def parse_brazilian_amount(text: str) -> str:
    """Parse an amount such as '1.234,56'. Return null if it is malformed or overflows ``MONEY``."""
    normalized = f"replace(replace({text}, '.', ''), ',', '.')"
    # Detect near-zero values such as 1e-999999999 as doubles, because rescaling them as decimals would hang.
    return (
        f"CASE WHEN {normalized} RLIKE r'{_PLAIN_NUMBER}' THEN"
        f" IF(abs(try_cast({normalized} AS DOUBLE)) < 0.001, CAST(0 AS {MONEY}), try_cast({normalized} AS {MONEY})) END"
    )


def format_brazilian_number(value: str, decimals: int = 0) -> str:
    """Format a number with Brazilian separators, such as '1.234' or '1.234,56'."""
    return f"translate(format_number({value}, {decimals}), ',.', '.,')"


def format_brazilian_percent(fraction: str) -> str:
    """Format a fraction as a Brazilian percentage, such as '12,34%'."""
    return f"concat({format_brazilian_number(f'100 * {fraction}', 2)}, '%')"
