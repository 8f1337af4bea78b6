"""Control records persisted across runs as small JSON files: watermarks, logs and manifests."""

import json
from dataclasses import asdict, is_dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from quotelake.sources.location import Location

Record = dict[str, Any]

_ENTRY_PATTERN = "[0-9]*.json"


def utc_now() -> datetime:
    """Return the naive UTC time for audit timestamps and logs. Business logic never uses the wall clock."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_json(record: object) -> str:
    """Serialize a record to JSON, encoding timestamps and decimals as strings."""
    return json.dumps(
        record,
        ensure_ascii=False,
        indent=1,
        default=lambda value: asdict(value) if is_dataclass(value) else str(value),
    )


class Journal:
    """An append-only log of numbered records. Writes are atomic, so a crash can't leave a partial record."""

    def __init__(self, folder: Location):
        self.folder = folder

    def last_number(self) -> int:
        """Return the sequence number of the latest record, or 0 if the journal is empty."""
        name = self.folder.last_name(_ENTRY_PATTERN)
        return int(name.removesuffix(".json")) if name else 0

    def read(self, number: int) -> Record:
        return json.loads(self._entry(number).read_text())

    def latest(self) -> Record | None:
        number = self.last_number()
        return self.read(number) if number else None

    def records(self) -> list[Record]:
        """Return all records, oldest first."""
        return [
            json.loads((self.folder / name).read_text())
            for name in self.folder.names(_ENTRY_PATTERN)
        ]

    def frame(self, schema: str) -> DataFrame:
        """Return all records as a DataFrame with the fields in ``schema``, read on the executors."""
        if not self.last_number():
            return self.folder.spark.createDataFrame([], schema)
        reader = self.folder.spark.read.options(
            multiLine=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]"
        )
        return reader.json((self.folder / _ENTRY_PATTERN).path, schema)

    def append(self, record: object, after: int | None = None) -> None:
        """Append a record. If ``after`` is given, raise ``FileExistsError`` when a record already follows it."""
        previous_number = self.last_number() if after is None else after
        self._entry(previous_number + 1).create_text(to_json(record))

    def _entry(self, number: int) -> Location:
        return self.folder / f"{number:012d}.json"


class Watermarks:
    """Per-table high watermarks: the highest source version that a layer has ingested."""

    def __init__(self, folder: Location):
        self._folder = folder

    def get(self, table: str) -> int | None:
        """Return the watermark, or None if the table was never loaded."""
        return self.get_with_run(table)[0]

    def get_with_run(self, table: str) -> tuple[int | None, str | None]:
        """Return the watermark and the id of the run that saved it."""
        record = Journal(self._folder / table).latest() or {}
        return record.get("mark"), record.get("run_id")

    def save(self, table: str, watermark: int | None, run_id: str) -> None:
        """Update the watermark. None resets it, forcing a full load next time."""
        Journal(self._folder / table).append({"mark": watermark, "run_id": run_id})
