"""Expose the library's scalar expressions as SQL functions."""

from pyspark.sql import SparkSession

from quotelake.functions import dates, keys, numbers, text


def register_functions(spark: SparkSession) -> None:
    """Register session-scoped SQL functions. Spark inlines them, so they add no overhead over built-ins."""
    definitions = {
        "date_key(moment DATE) RETURNS INT": dates.date_key("moment"),
        "value_band_key(amount DECIMAL(24, 2)) RETURNS INT": keys.value_band_key(
            "amount"
        ),
        "partner_key(partner_id BIGINT, noted_name STRING) RETURNS BIGINT": keys.partner_key(
            noted_name="noted_name"
        ),
        "normalized_name(full_name STRING) RETURNS STRING": text.normalize_name(
            "full_name"
        ),
        "noted_partner(objective STRING) RETURNS STRING": text.extract_partner_name(
            "objective"
        ),
        "brazilian_amount(written STRING) RETURNS DECIMAL(14, 2)": numbers.parse_brazilian_amount(
            "written"
        ),
        "brazilian_percent(fraction DOUBLE) RETURNS STRING": numbers.format_brazilian_percent(
            "fraction"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
