"""Builders for source test data. Tests specify only the relevant columns; the rest use default values."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.plans.current import Current
from quotelake.plans.silver import DerivedSilver, Silver
from quotelake.sources.schemas import TABLE_NAMES, source_schema
from quotelake.sources.tables import LazyTables, Tables

Rows = Sequence[Mapping[str, object]]

_TIME = "2024-03-01 10:00"
_DAY = "2024-03-01"

# Default values for the columns that are never null in the source, keyed by table.
REQUIRED_DEFAULTS = {
    "registry": dict(kind="unit", title="Title"),
    "customer_records": dict(
        person_type="PF",
        full_name="Ana",
        unit_id=1,
        registered_at=_TIME,
        is_active=True,
    ),
    "customer_addresses": dict(
        customer_id=1, address_type="OBRA", city="City", state_code="SP", is_main=False
    ),
    "quote_headers": dict(
        quote_no=1,
        unit_id=1,
        customer_id=1,
        quote_type=1,
        phase=1,
        seller_id=2,
        registered_at=_TIME,
        gross=100,
        discount=0,
        discount_pct=0,
        net=100,
    ),
    "quote_items": dict(
        quote_id=1, product_id=3, quantity=1, unit_price=100, line_total=100, line_no=1
    ),
    "quote_phases": dict(quote_id=1, phase=1, entered_at=_TIME, entered_by="login"),
    "quote_stages": dict(quote_id=1, stage_id=4, registered_at=_TIME),
    "follow_ups": dict(
        quote_id=1, staff_id=2, contacted_at=_TIME, contact_type="EMAIL"
    ),
    "quote_audit": dict(
        quote_id=1, field_name="vl_total_liquido", changed_by="login", changed_at=_TIME
    ),
    "instalments": dict(
        receipt_id=1,
        quote_id=1,
        payment_form_id=5,
        receipt_instalments=1,
        instalment_no=1,
        due_on=_DAY,
        amount=100,
        is_paid=False,
    ),
    "payments": dict(
        instalment_id=1,
        paid_on=_DAY,
        amount=100,
        interest=0,
        rebate=0,
        payment_form_id=5,
    ),
    "commissions": dict(
        quote_id=1,
        commission_type="VENDEDOR",
        pct=1,
        base_amount=100,
        amount=1,
        competence="2024-03",
        assessed_on=_DAY,
        is_paid=False,
    ),
}


def _cast_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value


def make_arrow_table(table: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the full source schema. IDs and row versions increment from 1 unless provided."""
    schema = source_schema(table)
    records = []
    for row_num, overrides in enumerate(rows, 1):
        assert overrides.keys() <= set(schema.names), overrides
        row = (
            dict(id=row_num, row_version=row_num, updated_at=_TIME, loaded_at=_TIME)
            | REQUIRED_DEFAULTS[table]
            | dict(overrides)
        )
        records.append(
            {
                field.name: _cast_value(row.get(field.name), field.dataType)
                for field in schema
            }
        )
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), source_schema(table))


def make_versioned_tables(spark: SparkSession, **tables: Rows) -> Tables:
    """Build all twelve source tables. Unspecified tables are empty."""
    return LazyTables(
        TABLE_NAMES, lambda table: make_df(spark, table, tables.get(table, []))
    )


def make_current_tables(spark: SparkSession, **tables: Rows) -> Tables:
    return Current(make_versioned_tables(spark, **tables))


def make_silver(spark: SparkSession, **tables: Rows) -> Silver:
    return DerivedSilver(make_current_tables(spark, **tables))


def write_export(export_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all twelve source tables to ``export_dir`` as Parquet. Unspecified tables are empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_NAMES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            export_dir / f"{table}.parquet",
        )
    return str(export_dir)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``df`` into a dict mapping each unique key to a column value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is repeated"
    return values_by_key


def collect_normalized_rows(df: DataFrame) -> list[tuple]:
    """Collect and sort rows, converting dates to strings and rounding decimals and floats to nine places."""

    def normalize(value: object) -> object:
        if isinstance(value, Decimal | float):
            return round(float(value), 9)
        return str(value) if isinstance(value, date) else value

    rows = [tuple(map(normalize, row)) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
