import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from quotelake.functions import dates, keys, numbers, text
from quotelake.functions.catalog import register_functions
from quotelake.functions.columns import literal
from quotelake.sources.tables import create_literal_df


def evaluate(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = create_literal_df(spark, rows, schema).selectExpr(expression).collect()
    return {value: result[0] for value, result in zip(inputs, results, strict=True)}


def assert_evaluates_to(spark, expression, schema, expected):
    assert evaluate(spark, expression, schema, list(expected)) == expected


def test_normalize_name_lowercases_and_strips_accents_and_extra_whitespace(spark):
    expected = {
        "  JOSÉ   da\tConceição ": "jose da conceicao",
        "José\r\nÁvila": "jose avila",
        "\tAna": " ana",
        "Łukasz SØREN": "łukasz søren",
        "Nguyễn 한국": "nguyen 한국",
        "   ": "",
    }
    assert_evaluates_to(spark, text.normalize_name("name"), "name string", expected)


def test_precomposed_and_decomposed_accents_normalize_identically(spark):
    letters = "".join(
        chr(code)
        for code in (*range(0xC0, 0x250), *range(0x386, 0x4FF), *range(0x1E00, 0x1F00))
    )
    variants = [unicodedata.normalize(form, letters) for form in ("NFC", "NFD")]
    assert (
        len(
            set(
                evaluate(
                    spark, text.normalize_name("name"), "name string", variants
                ).values()
            )
        )
        == 1
    )


def test_extracts_partner_name_from_free_text(spark):
    expected = {
        "Indicação: Ateliê Sul. Cozinha.": "Ateliê Sul",
        "Indicação:   Ateliê . x": "Ateliê",
        "Indicação: sem ponto": "",
        "Indicação:Junto. Indicação: Depois.": "Depois",
        " Indicação: Ateliê.": None,
        None: None,
    }
    assert_evaluates_to(
        spark, text.extract_partner_name("objective"), "objective string", expected
    )


def test_parse_brazilian_amount_returns_exact_decimal_or_null(spark):
    # The malformed strings are synthetic test data.
    amounts = {
        "1.234,56": "1234.56",
        "7315.40": "731540",
        "88,125": "88.13",
        "-88,125": "-88.13",
        " +1,5e2\t": "150",
        "0,005": "0.01",
        "0e99": "0",
        "1e-999999999": "0",
        "999.999.999.999,99": "999999999999.99",
    }
    invalid_inputs = [
        "",
        "(criação)",
        "R$ 4,00",
        "1,2,3",
        "NaN",
        "Infinity",
        "1e999999999",
        "1.000.000.000.000",
        "١٢",
        None,
    ]
    expected = {
        raw_text: Decimal(amount) for raw_text, amount in amounts.items()
    } | dict.fromkeys(invalid_inputs)
    assert_evaluates_to(
        spark, numbers.parse_brazilian_amount("written"), "written string", expected
    )


def test_formats_brazilian_percentages_and_numbers(spark):
    assert_evaluates_to(
        spark,
        numbers.format_brazilian_percent("x"),
        "x double",
        {0.1234: "12,34%", 0.0: "0,00%", 1.0: "100,00%"},
    )
    assert_evaluates_to(
        spark,
        numbers.format_brazilian_number("x"),
        "x bigint",
        {1234: "1.234", 12: "12", 1234567: "1.234.567"},
    )


def test_rounded_ratio_rounds_half_away_from_zero_exactly(spark):
    pairs = [(n, d) for n in range(-40, 41) for d in (-16, 3, 7, 16, 80, 2000)] + [
        (10**15 - 1, 2 * 10**18)
    ]
    expected = {
        (n, d): (Decimal(n) / d).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for n, d in pairs
    }
    assert_evaluates_to(
        spark,
        numbers.rounded_ratio("n", "d", 20, 3),
        "n bigint, d bigint",
        expected | {(1, 0): None},
    )


def test_value_band_upper_bounds_are_inclusive(spark):
    bands = {
        "-1": -1,
        "0": -1,
        "0.01": 1,
        "20000": 1,
        "20000.01": 2,
        "70000": 2,
        "200000": 3,
        "400000": 4,
        "400001": 5,
    }
    expected = {Decimal(amount): band for amount, band in bands.items()} | {None: -1}
    assert_evaluates_to(
        spark, keys.value_band_key("gross"), "gross decimal(14, 2)", expected
    )


def test_partner_id_takes_precedence_over_free_text_partner(spark):
    expected = {
        (7, "Ateliê"): 7,
        (7, None): 7,
        (None, "Ateliê"): -2,
        (None, ""): -2,
        (None, None): -1,
    }
    assert_evaluates_to(
        spark,
        keys.partner_key(),
        "partner_id bigint, free_text_partner string",
        expected,
    )


def test_days_between_counts_calendar_days_and_seconds_between_ignores_dst(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    across_midnight = (datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2, 0, 1))
    across_dst = (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 3, 30, 0, 999_999))
    assert_evaluates_to(
        spark, dates.days_between("a", "b"), schema, {across_midnight: 1, across_dst: 0}
    )
    assert_evaluates_to(
        spark,
        dates.seconds_between("a", "b"),
        schema,
        {across_midnight: 120, across_dst: 7200},
    )


def test_parse_year_month_requires_exact_format(spark):
    malformed = dict.fromkeys(
        ["2024-13", "2024-2", "02/2024", "2024-02\n", " 2024-02", "2024-02-01", ""]
    )
    assert_evaluates_to(
        spark,
        dates.parse_year_month("month"),
        "month string",
        {"2024-02": date(2024, 2, 1)} | malformed,
    )


def test_literals_round_trip_including_quotes_and_backslashes(spark):
    values = [
        "it's",
        "a\\b",
        "\\'",
        5,
        None,
        date(2024, 2, 29),
        datetime(2024, 2, 29, 1, 2, 3, 4),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    row = spark.sql(
        """SELECT date_key(TIMESTAMP_NTZ '2024-02-29 23:00:00'), date_key(NULL), value_band_key(70000),
        partner_key(NULL, noted_partner('Indicação: Sul.')), normalized_name(' JOSÉ '), brazilian_amount('1.234,5'),
        brazilian_percent(0.5)"""
    ).first()
    assert tuple(row) == (20240229, -1, 2, -2, "jose", Decimal("1234.50"), "50,00%")
