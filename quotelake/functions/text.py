"""Name normalization and free-text parsing."""

import unicodedata
from functools import cache

from quotelake.domain import PARTNER_NOTE_PREFIX
from quotelake.functions.columns import literal

# All precomposed accented characters are in the first two Unicode planes.
_PRECOMPOSED_RANGE = range(0x80, 0x20000)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return lowercase accented characters and their base characters as parallel strings for ``translate``."""
    accent_map = {}
    for character in map(chr, _PRECOMPOSED_RANGE):
        decomposed = unicodedata.normalize("NFD", character)
        if len(decomposed) > 1 and character == character.lower():
            base_chars = [
                part
                for part in decomposed
                if not unicodedata.category(part).startswith("M")
            ]
            if len(base_chars) == 1:
                accent_map[character] = base_chars[0]
    return "".join(accent_map), "".join(accent_map.values())


def normalize_name(name: str) -> str:
    """Normalize a name for matching: trim, lowercase, strip accents and collapse whitespace.

    Both precomposed accents and combining marks are removed. Letters with no decomposition,
    such as ł and ø, are preserved.
    """
    accented_chars, base_chars = _build_accent_table()
    folded = f"translate(lower(trim({name})), {literal(accented_chars)}, {literal(base_chars)})"
    return rf"regexp_replace(regexp_replace({folded}, r'\p{{M}}+', ''), r'[ \t\n\r\f]+', ' ')"


def extract_partner_name(objective: str) -> str:
    """Extract the partner name from a quote's free-text objective.

    Return null if the objective doesn't start with a partner note. A malformed note returns an empty
    string, meaning that the quote was referred by a partner who cannot be identified.
    """
    name = rf"trim(regexp_extract({objective}, r'{PARTNER_NOTE_PREFIX} ([^.]++)\.', 1))"
    return f"IF(startswith({objective}, '{PARTNER_NOTE_PREFIX}'), {name}, NULL)"
