"""Independent reference implementations of the queries, in DuckDB SQL.

The ``sql`` folder next to a package's queries holds one file per result. The SQL is deliberately naive
and not written to scale; tests compare Spark's results against it. A file can reference source tables
by name, their current rows as ``current_<table>``, and any other file by its name.
"""

import re
from collections.abc import Iterable
from pathlib import Path

from quotelake.sources.schemas import TABLE_NAMES

_CURRENT_ROWS_SQL = "SELECT DISTINCT * FROM {0} AS v WHERE row_version = (SELECT max(row_version) FROM {0} WHERE id = v.id)"
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class PlainSql:
    """Reference SQL files loaded from the library and any extra folders."""

    def __init__(self, extra_folders: Iterable[Path] = ()):
        self._texts = {
            f"current_{table}": _CURRENT_ROWS_SQL.format(table) for table in TABLE_NAMES
        }
        for folder in (Path(__file__).parent, *extra_folders):
            self._texts |= {
                file.stem: file.read_text(encoding="utf-8")
                for file in folder.glob("*/sql/*.sql")
            }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement for a result, with all its dependencies as CTEs."""
        ctes: dict[str, str] = {}

        def add_cte(cte_name: str) -> None:
            if cte_name in self._texts and cte_name not in ctes:
                for dependency in _TABLE_REFERENCE.findall(self._texts[cte_name]):
                    add_cte(dependency)
                ctes[cte_name] = f"{cte_name} AS (\n{self._texts[cte_name].strip()}\n)"

        add_cte(name)
        return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
