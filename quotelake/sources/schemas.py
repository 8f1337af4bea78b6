"""Explicit schemas for the source tables. Nothing in the lake relies on schema inference."""

import re
from functools import cache

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps source column types to Spark types; decimals keep their own precision and scale.
_STORED_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "smallint": ShortType(),
    "tinyint": ShortType(),
    "bit": BooleanType(),
    "boolean": BooleanType(),
    "float": DoubleType(),
    "real": DoubleType(),
    "double": DoubleType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "datetime2": TimestampNTZType(),
    "smalldatetime": TimestampNTZType(),
    "timestamp": TimestampNTZType(),
    "char": StringType(),
    "nchar": StringType(),
    "varchar": StringType(),
    "nvarchar": StringType(),
    "text": StringType(),
    "longvarchar": StringType(),
    "longnvarchar": StringType(),
    "clob": StringType(),
    "binary": BinaryType(),
    "varbinary": BinaryType(),
    "rowversion": BinaryType(),
}
_DEFAULT_DECIMAL = (18, 0)
_TYPE = re.compile(r"(?P<base>\w+)(?:\((?P<size>\d+|max)(?:, ?(?P<scale>\d+))?\))?")

# Every table is a history of row versions: ``id`` comes first and these columns last.
VERSION_COLUMNS = ("updated_at", "row_version", "loaded_at")
_VERSION_DECLARATION = "updated_at datetime2, row_version bigint, loaded_at datetime2"

# The business columns of each table. Parent tables are listed before their child tables.
_DECLARATIONS = {
    "registry": """
        kind varchar, title varchar, code varchar, subtype varchar, unit_id bigint, seller_id bigint,
        category_id bigint, supplier_id bigint, sort_order smallint, limit_days smallint, district varchar,
        city varchar, default_pct decimal(5,2), list_price decimal(14,2), list_cost decimal(14,2),
        is_service bit, started_on date, ended_on date, is_active bit""",
    "customer_records": """
        person_type varchar, full_name varchar, tax_code varchar, email varchar, channel_id bigint,
        referrer_id bigint, partner_id bigint, unit_id bigint, registered_at datetime2, is_active bit""",
    "customer_addresses": """
        customer_id bigint, address_type varchar, street varchar, district varchar, city varchar,
        state_code varchar, postcode varchar, is_main bit""",
    "quote_headers": """
        quote_no bigint, unit_id bigint, customer_id bigint, quote_type smallint, phase smallint,
        channel_id bigint, partner_id bigint, seller_id bigint, designer_id bigint, supervisor_id bigint,
        revises_id bigint, objective varchar, registered_at datetime2, finished_at datetime2,
        loss_reason_id bigint, cancelled_at datetime2, gross decimal(14,2), discount decimal(14,2),
        discount_pct decimal(5,2), net decimal(14,2), seller_pct decimal(5,2), seller_fee decimal(14,2),
        partner_pct decimal(5,2), partner_fee decimal(14,2), designer_pct decimal(5,2),
        designer_fee decimal(14,2), payment_form_id bigint""",
    "quote_items": """
        quote_id bigint, room_id bigint, product_id bigint, remark varchar, quantity decimal(12,3),
        unit_price decimal(14,2), line_cost decimal(14,2), line_total decimal(14,2), line_no smallint,
        cancelled_at datetime2""",
    "quote_phases": """
        quote_id bigint, phase smallint, entered_at datetime2, left_at datetime2, entered_by varchar""",
    "quote_stages": """
        quote_id bigint, stage_id bigint, registered_at datetime2, due_on date, finished_at datetime2,
        cancelled_at datetime2""",
    "follow_ups": """
        quote_id bigint, staff_id bigint, contacted_at datetime2, contact_type varchar, remark varchar,
        next_contact_on date""",
    "quote_audit": """
        quote_id bigint, field_name varchar, old_text varchar, new_text varchar, changed_by varchar,
        changed_at datetime2""",
    "instalments": """
        receipt_id bigint, quote_id bigint, payment_form_id bigint, receipt_instalments smallint,
        receipt_cancelled_on date, instalment_no smallint, due_on date, amount decimal(14,2), is_paid bit,
        document_no varchar, cancelled_on date""",
    "payments": """
        instalment_id bigint, paid_on date, amount decimal(14,2), interest decimal(14,2),
        rebate decimal(14,2), payment_form_id bigint""",
    "commissions": """
        quote_id bigint, commission_type varchar, staff_id bigint, partner_id bigint, pct decimal(5,2),
        base_amount decimal(14,2), amount decimal(14,2), competence varchar, assessed_on date, paid_on date,
        is_paid bit""",
}
TABLE_NAMES = tuple(_DECLARATIONS)

# Audit columns that staging sets on every inserted or updated row.
_METADATA_DECLARATION = (
    "staged_at datetime2, source_name varchar, source_version bigint"
)
DEFAULT_SOURCE_NAME = "primary"


def to_spark_type(source_type: str) -> DataType:
    """Return the Spark type that losslessly represents a source column type.

    An unknown type raises ``ValueError``, since guessing would silently corrupt the history.
    """
    match = _TYPE.fullmatch(source_type.strip().lower())
    if match and match["base"] in ("decimal", "numeric"):
        precision, scale = (
            (int(match["size"]), int(match["scale"] or 0))
            if match["size"]
            else _DEFAULT_DECIMAL
        )
        return DecimalType(precision, scale)
    if match and match["base"] in _STORED_TYPES:
        return _STORED_TYPES[match["base"]]
    raise ValueError(f"no stored type for source type {source_type!r}")


def parse_schema(ddl: str) -> StructType:
    """Parse a ``name type, name type`` DDL string of source types into a Spark schema."""
    columns = (
        column.split(maxsplit=1) for column in re.split(r",\s+(?=\D)", ddl.strip())
    )
    return StructType(
        [StructField(name, to_spark_type(source_type)) for name, source_type in columns]
    )


@cache
def source_schema(table: str) -> StructType:
    """Return a table's schema as delivered by the source."""
    return parse_schema(
        f"id bigint, {_DECLARATIONS[table].strip()}, {_VERSION_DECLARATION}"
    )


@cache
def staged_schema(table: str) -> StructType:
    """Return a table's staging and bronze schema: the source columns followed by the audit columns."""
    return StructType(
        source_schema(table).fields + parse_schema(_METADATA_DECLARATION).fields
    )


def source_columns(table: str, *column_names: str) -> StructType:
    """Return the source schema projected to ``id``, ``row_version`` and the given columns."""
    return StructType(
        [source_schema(table)[name] for name in ("id", "row_version", *column_names)]
    )


def business_columns(table: str) -> list[str]:
    """Return a table's business column names, excluding the key and version columns."""
    return [
        name for name in source_schema(table).names[1:] if name not in VERSION_COLUMNS
    ]
