"""Bitmap pre-filters that identify candidate rows so that the rest can skip a shuffle.

Keys are encoded as bits of 64-bit words, which are merged into a bounded number of slots and broadcast.
Collisions can cause false positives but never false negatives, so candidates still need an exact check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quotelake.functions.columns import aliased_exprs

# Maximum number of bitmap words to broadcast (tens of megabytes).
MOST_WORDS = 1_000_003


def numeric_key(rows: DataFrame, key: str) -> str:
    """Return SQL that maps a key to a deterministic BIGINT. Integers are not hashed, which preserves locality."""
    is_integer = isinstance(rows.schema[key].dataType, IntegralType)
    return f"coalesce(CAST({key} AS BIGINT), 0)" if is_integer else f"xxhash64({key})"


def split_by_key_membership(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the single column of ``keys``."""
    [key] = keys.columns
    key_bitmap = _build_key_bitmap(keys, key).selectExpr("_word", "_bits AS _wanted")
    intersection = (
        _build_key_bitmap(rows, key)
        .join(key_bitmap, "_word")
        .selectExpr("_word", "_bits & _wanted AS _bits")
    )
    return _split_by_bitmap(rows, key, intersection)


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be duplicated and those whose key is definitely unique."""
    word, bit = _place(rows, key)
    bitmap = rows.groupBy(*aliased_exprs(_word=word)).agg(
        *aliased_exprs(met=f"bit_or({bit})", odd=f"bit_xor({bit})", n="count(*)")
    )
    # If the row count shows that no key occurs more than twice, only keys with an even count are duplicates.
    duplicate_bits = "IF(n = bit_count(met) + bit_count(met ^ odd), met ^ odd, met)"
    return _split_by_bitmap(
        rows, key, bitmap.selectExpr("_word", f"{duplicate_bits} AS _bits")
    )


def _place(rows: DataFrame, key: str) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and bit mask."""
    key_expr = numeric_key(rows, key)
    return f"shiftright({key_expr}, 6)", f"shiftleft(1L, CAST({key_expr} & 63 AS INT))"


def _build_key_bitmap(rows: DataFrame, key: str) -> DataFrame:
    word, bit = _place(rows, key)
    return rows.groupBy(*aliased_exprs(_word=word)).agg(
        *aliased_exprs(_bits=f"bit_or({bit})")
    )


def _split_by_bitmap(
    rows: DataFrame, key: str, bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word, bit = _place(rows, key)
    words_by_slot = bitmap.filter("_bits <> 0").groupBy(
        *aliased_exprs(_slot=f"pmod(_word, {MOST_WORDS})")
    )
    slots = F.broadcast(words_by_slot.agg(*aliased_exprs(_bits="bit_or(_bits)")))
    is_bit_set = F.expr(f"pmod({word}, {MOST_WORDS}) = _slot AND _bits & {bit} <> 0")
    return rows.join(slots, is_bit_set, "left_semi"), rows.join(
        slots, is_bit_set, "left_anti"
    )
