"""Test the board reports against hand-calculated results on a small set of quotes."""

import pytest

from quotelake.reports import queries
from tests.support.rows import collect_normalized_rows, write_export

NOTED_PARTNER = "Indicação: Caio."

# The as-of date is 28 February 2025, the registration date of cancelled quote 8.
QUOTES = [
    dict(
        id=1,
        phase=6,
        registered_at="2023-02-01",
        gross=100,
        net=80,
        partner_id=20,
        partner_fee=9,
    ),
    dict(
        id=2,
        phase=6,
        registered_at="2024-02-25",
        gross=2000,
        net=1999,
        seller_fee=10,
        designer_fee=5,
    ),
    dict(
        id=3,
        phase=6,
        registered_at="2024-02-26",
        gross=0,
        net=0,
        customer_id=2,
        objective=NOTED_PARTNER,
    ),
    dict(
        id=4,
        phase=6,
        registered_at="2025-01-10",
        gross=400,
        net=300,
        customer_id=3,
        partner_id=20,
        partner_fee=30,
    ),
    dict(
        id=5,
        phase=6,
        registered_at="2025-01-10",
        gross=100,
        net=100,
        customer_id=404,
        partner_id=21,
        seller_id=3,
    ),
    dict(id=6, phase=7, registered_at="2024-07-31 23:59:59"),
    dict(id=7, phase=2, registered_at="2024-08-01", seller_id=4),
    dict(id=8, phase=6, registered_at="2025-02-28", cancelled_at="2025-02-28"),
    dict(
        id=9,
        phase=6,
        registered_at="2025-01-10",
        gross=400,
        net=400,
        partner_id=22,
        seller_id=4,
    ),
    *(
        dict(id=key, phase=7, registered_at="2025-01-11", seller_id=4)
        for key in (10, 11, 12)
    ),
]
WON_ON = {
    1: "2023-02-28",
    2: "2024-02-29",
    3: "2024-03-03",
    4: "2025-02-28",
    5: "2025-01-20",
    8: "2025-02-28",
}

TABLES = {
    "registry": [
        dict(id=1, kind="unit"),
        *(
            dict(id=key, kind="staff", subtype="VENDEDOR", unit_id=1, title=title)
            for key, title in ((2, "Rui"), (3, "Rui"), (4, "Eva"))
        ),
        dict(id=20, kind="partner", subtype="ESCRITORIO", title="Arco"),
        dict(id=21, kind="partner", subtype="ESCRITORIO", title="Arco"),
        dict(id=22, kind="partner", title="Arco"),
        dict(id=30, kind="product", category_id=31),
    ],
    "customer_records": [
        dict(full_name="Ana Sá"),
        dict(full_name="ANA  SA"),
        dict(full_name="Bia"),
    ],
    "quote_headers": QUOTES,
    "quote_phases": [
        dict(quote_id=key, phase=6, entered_at=day)
        for key, day in (WON_ON | {9: "2025-03-01"}).items()
    ],
    "quote_items": [
        dict(quote_id=1, product_id=30, line_total=60, line_cost=50),
        dict(quote_id=1, product_id=30, line_total=40),
        dict(
            quote_id=1,
            product_id=30,
            line_total=7,
            line_cost=7,
            cancelled_at="2023-02-02",
        ),
        dict(quote_id=1, product_id=404, line_total=9, line_cost=35),
        dict(quote_id=6, product_id=30, line_total=100, line_cost=1, room_id=5),
    ],
    "instalments": [
        dict(id=1, due_on="2025-02-10", amount=50, is_paid=True),
        dict(id=2, due_on="2025-02-27", amount=30),
        dict(id=3, due_on="2025-02-28", amount=20),
        dict(id=4, due_on="2025-02-01", cancelled_on="2025-02-01"),
        dict(id=5, due_on="2025-02-01", quote_id=8),
        dict(id=6, due_on="2025-03-01", amount=5, receipt_cancelled_on="2025-01-01"),
    ],
    "payments": [
        dict(instalment_id=1, paid_on="2025-02-13", amount=20),
        dict(instalment_id=1, paid_on="2025-04-01", amount=30),
        dict(instalment_id=2, paid_on="2025-02-01", amount=10),
    ],
    "quote_audit": [
        dict(new_text="(criação)", changed_at="2024-01-01"),
        dict(new_text="1.000,00", changed_at="2024-01-02 10:00:00"),
        dict(new_text="a combinar", changed_at="2024-01-02 10:01:00.9"),
        dict(new_text="900,005", changed_at="2024-01-02 10:01:30"),
        dict(new_text="950", changed_at="2024-01-02 10:01:30"),
        dict(new_text="5,00", field_name="vl_desconto"),
        dict(new_text="", quote_id=404),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Provide a function that returns the report rows matching equality filters, without the filter columns."""
    export = write_export(tmp_path_factory.mktemp("board"), TABLES)

    def run_report(query, parameters=None, **filters):
        result = query(spark, export, **parameters or {})
        for column, value in filters.items():
            result = result.filter(result[column] == value).drop(column)
        return collect_normalized_rows(result)

    return run_report


def test_week_starts_monday_across_months_and_average_ticket_excludes_zero_sales(
    report,
):
    assert report(
        queries.sold_by_period_and_cut, period_kind="week", period_start="2024-02-26"
    ) == [
        ("all", 0, 2, 2000, 1999, 1999, 0.9995, 1999),
        ("channel", -1, 2, 2000, 1999, 1999, 0.9995, 1999),
        ("partner", -2, 1, 0, 0, 0, None, None),
        ("partner", -1, 1, 2000, 1999, 1999, 0.9995, 1999),
        ("seller", 2, 2, 2000, 1999, 1999, 0.9995, 1999),
    ]


def test_volume_ranking_breaks_ties_by_value_and_excludes_sales_without_customer(
    report,
):
    assert report(queries.top_by_volume, won_year=2025) == [
        ("channel", 1, -1, 2, 700),
        ("customer", 1, 1, 1, 400),
        ("customer", 2, 3, 1, 300),
        ("partner", 1, 22, 1, 400),
        ("partner", 2, 20, 1, 300),
        ("seller", 1, 4, 1, 400),
        ("seller", 2, 2, 1, 300),
    ]


def test_annual_margins_round_half_away_from_zero(report):
    # In 2023, a cost of 85 on a net of 80 gives a margin of -0.0625; in 2024, the net-to-gross ratio is 0.9995.
    assert report(queries.annual_review) == [
        (2023, 1, 100, 80, 9, 0.8, -0.063),
        (2024, 2, 2000, 1999, 15, 1, 1),
        (2025, 3, 900, 800, 30, 0.889, 1),
    ]


def test_year_to_date_includes_as_of_date_and_excludes_leap_day(report):
    assert report(queries.year_to_date_comparison) == [
        (2023, 1, 80, 0, 0, None),
        (2025, 2, 400, 0, 80, None),
    ]


def test_leap_day_is_compared_with_february_28_of_prior_years(report):
    metrics_by_day = {
        day: metrics for day, *metrics in report(queries.daily_sales_vs_prior_years)
    }
    assert (min(metrics_by_day), max(metrics_by_day), len(metrics_by_day)) == (
        "2021-01-01",
        "2025-02-28",
        4 * 365 + 1 + 59,
    )
    assert metrics_by_day["2024-02-28"] == [0, 0, 80, 0, 0]
    assert metrics_by_day["2024-02-29"] == [1, 1999, 80, 0, 1999]
    assert metrics_by_day["2025-02-28"] == [1, 300, 0, 80, 400]


def test_instalment_due_today_is_not_overdue_and_early_payment_is_not_late(report):
    assert report(queries.receivables_by_due_month, payment_form_id=5) == [
        ("2025-02", 3, 100, 60, 1, 30, 1.5),
        ("2025-03", 1, 5, 0, 0, 0, None),
    ]


def test_category_margins_exclude_cancelled_items_and_unknown_products(report):
    assert report(queries.category_margins) == [
        (2023, 31, -1, 2, 100, 100, 50, 0.5),
        (2024, 31, 5, 1, 100, 0, 0, None),
    ]


def test_price_reduction_is_detected_across_revisions_with_null_amounts(report):
    assert report(queries.renegotiation_by_quote) == [
        (1, 4, 60, 1000, 950, 1),
        (404, 1, None, None, None, 0),
    ]
