"""Special dimension members that fact rows reference when the source value is missing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from quotelake.sources.tables import create_literal_df

# Labels for the unknown member: masculine, feminine, and abbreviations for codes.
UNKNOWN_NAME = "Não informado"
UNKNOWN_NAME_FEMININE = "Não informada"
UNKNOWN_CODE = "N/D"
UNKNOWN_LABEL = "n/d"


def append_special_members(
    dimension: DataFrame, *members: Mapping[str, object]
) -> DataFrame:
    """Append special members to a dimension. Columns omitted from a member default to null."""
    schema = StructType(
        [StructField(field.name, field.dataType) for field in dimension.schema]
    )
    unknown_columns = {name for member in members for name in member} - set(
        schema.names
    )
    if unknown_columns:
        raise ValueError(
            f"the dimension has no column {', '.join(sorted(unknown_columns))}"
        )
    rows = [[member.get(name) for name in schema.names] for member in members]
    return dimension.union(create_literal_df(dimension.sparkSession, rows, schema))
