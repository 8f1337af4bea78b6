"""Test each silver-layer rule on a few rows against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

from quotelake.plans import rollups
from tests.support.rows import collect_by_key, make_silver


def test_closing_dates_are_derived_from_phase_history(spark):
    silver = make_silver(
        spark,
        quote_headers=[
            dict(phase=6, finished_at="1900-01-01"),
            dict(phase=7, finished_at="2024-02-01"),
            dict(phase=3),
            dict(phase=6, finished_at="2024-04-01"),
        ],
        quote_phases=[
            dict(quote_id=1, phase=7, entered_at="2024-03-02 00:01"),
            dict(quote_id=1, phase=6, entered_at="2024-05-01"),
            dict(quote_id=2, phase=7, entered_at="2024-02-28"),
            dict(quote_id=3, phase=6, entered_at="2024-03-05"),
        ],
    )
    quotes_df = silver.quotes(rollups.with_closing)
    assert collect_by_key(
        quotes_df, "id", "is_sentinel", "is_early_close", "closed_at", "days_to_close"
    ) == {
        1: (True, False, datetime(2024, 3, 2, 0, 1), 1),
        2: (False, True, datetime(2024, 2, 28), -2),
        3: (None, None, None, None),
        4: (False, False, None, None),
    }


def test_in_scope_uses_latest_row_version(spark):
    cancelled = dict(cancelled_at="2024-04-01")
    quotes = [
        dict(id=1),
        dict(id=1, **cancelled),
        dict(id=2, **cancelled),
        dict(id=2),
        dict(id=3, quote_type=2),
    ]
    assert collect_by_key(
        make_silver(spark, quote_headers=quotes).quotes(), "id", "in_scope"
    ) == {1: False, 2: True, 3: False}


def test_item_totals_match_header_within_five_cent_tolerance(spark):
    silver = make_silver(
        spark,
        quote_headers=[
            dict(gross="100.05"),
            dict(gross="100.06"),
            dict(gross=0, net=0),
        ],
        quote_items=[
            dict(quote_id=1, line_cost=130),
            dict(quote_id=1, line_cost=5, cancelled_at="2024-03-02"),
            dict(quote_id=2),
            dict(quote_id=99),
        ],
    )
    quotes_df = silver.quotes(rollups.with_item_totals)
    assert collect_by_key(
        quotes_df, "id", "item_count", "is_item_mismatch", "margin_amount"
    ) == {
        1: (1, False, -30),
        2: (1, True, 100),
        3: (0, False, 0),
    }


def test_work_status_is_latest_non_cancelled_known_stage(spark):
    silver = make_silver(
        spark,
        registry=[
            dict(kind="stage", title="Measure"),
            dict(kind="stage", title="Install"),
            dict(kind="room"),
        ],
        quote_headers=[dict(phase=6), dict(phase=6), dict(phase=7)],
        quote_stages=[
            dict(stage_id=1),
            dict(stage_id=2),
            dict(stage_id=1, registered_at="2024-04-01", cancelled_at="2024-04-02"),
            dict(stage_id=3, registered_at="2024-05-01"),
        ],
    )
    assert collect_by_key(
        silver.quotes(rollups.with_work_status),
        "id",
        "work_status",
        "won_without_stages",
    ) == {
        1: ("Install", False),
        2: ("NÃO DEFINIDO", True),
        3: ("NÃO DEFINIDO", False),
    }


def test_duplicate_customers_share_oldest_id_but_keep_own_address(spark):
    silver = make_silver(
        spark,
        customer_records=[
            dict(full_name="José Sá"),
            dict(full_name=" JOSE  SA"),
            dict(full_name="Josë Sa Jr"),
        ],
        customer_addresses=[
            dict(customer_id=1, district="First"),
            dict(customer_id=1, district="Main", is_main=True),
            dict(customer_id=1, district="Second main", is_main=True),
            dict(customer_id=2, district=""),
        ],
    )
    assert collect_by_key(
        silver["customer_records"],
        "id",
        "canonical_id",
        "is_duplicate",
        "district",
        "lacks_district",
    ) == {
        1: (1, False, "Main", False),
        2: (1, True, "", False),
        3: (3, False, None, True),
    }


def test_stages_are_flagged_late_as_of_business_date(spark):
    silver = make_silver(
        spark,
        registry=[dict(id=4, kind="stage")],
        quote_headers=[dict(registered_at="2024-06-10 08:00", quote_type=2)],
        quote_stages=[
            dict(due_on="2024-06-01", finished_at="2024-06-01 23:59"),
            dict(due_on="2024-06-01", finished_at="2024-06-02 00:00"),
            dict(due_on="2024-06-10"),
            dict(due_on="2024-06-09"),
            dict(due_on="2024-06-09", cancelled_at="2024-06-05"),
            dict(),
        ],
    )
    assert collect_by_key(silver["quote_stages"], "id", "is_late") == {
        1: False,
        2: True,
        3: False,
        4: True,
        5: False,
        6: None,
    }


def test_instalments_remain_overdue_after_partial_payment(spark):
    silver = make_silver(
        spark,
        quote_headers=[dict(registered_at="2024-06-10 08:00")],
        instalments=[
            dict(due_on="2024-06-01"),
            dict(due_on="2024-06-01", is_paid=True),
            dict(due_on="2024-06-10"),
            dict(due_on="2024-06-01", cancelled_on="2024-05-01"),
        ],
        payments=[
            dict(instalment_id=1, paid_on="2024-06-08", amount=30, interest=2),
            dict(instalment_id=1, paid_on="2024-06-04", amount=20),
            dict(instalment_id=2, paid_on="2024-05-20"),
        ],
    )
    assert collect_by_key(
        silver["instalments"],
        "id",
        "first_paid_on",
        "paid_total",
        "is_overdue",
        "days_late",
    ) == {
        1: (date(2024, 6, 4), 50, True, 3),
        2: (date(2024, 5, 20), 100, False, 0),
        3: (None, None, False, None),
        4: (None, None, False, None),
    }


def test_commissions_are_reconciled_against_quote_rates(spark):
    silver = make_silver(
        spark,
        quote_headers=[dict(seller_pct="0.75", partner_pct=1)],
        commissions=[
            dict(commission_type="VENDEDOR", base_amount="100.01"),
            dict(commission_type="PARCEIRO"),
            dict(commission_type="3D"),
            dict(commission_type="SUPERVISOR", pct=2),
            dict(quote_id=99),
        ],
    )
    assert collect_by_key(
        silver["commissions"], "id", "is_divergent", "amount_gap"
    ) == {
        1: (True, Decimal("0.249925")),
        2: (False, 0),
        3: (None, 1),
        4: (False, -1),
    }
