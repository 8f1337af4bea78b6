from datetime import datetime

import pytest

from quotelake.plans.calendar import dim_calendar
from quotelake.plans.facts import fact_funnel_position, fact_quotes, fact_won_quotes
from quotelake.plans.snapshots import changes_between, quotes_as_of
from tests.support.rows import collect_by_key, make_current_tables, make_silver


def test_calendar_edge_cases(spark):
    calendar_df = dim_calendar(
        make_silver(spark, quote_headers=[dict(registered_at="2025-02-28 10:00")])
    )
    days = collect_by_key(
        calendar_df,
        "date_key",
        "year_week",
        "day_name",
        "prior_year_key",
        "is_elapsed",
        "is_comparable",
    )
    assert len(days) == 2557
    assert days[20210101] == ("2021-W53", "Sexta", 20200101, True, True)
    assert days[20240229] == ("2024-W09", "Quinta", 20230228, True, False)
    assert days[20270228] == ("2027-W08", "Domingo", 20260228, False, True)
    assert days[-1] == ("n/d", "Data inválida", -1, False, False)


def test_funnel_position_uses_latest_phase_for_each_month(spark):
    silver = make_silver(
        spark,
        quote_headers=[
            dict(registered_at="2024-02-10"),
            dict(registered_at="2024-06-15 08:00", quote_type=2),
        ],
        quote_phases=[
            dict(phase=1, entered_at="2023-12-01"),
            dict(phase=2, entered_at="2024-03-31 23:59"),
            dict(phase=7, entered_at="2024-03-31 23:59"),
            dict(phase=4, entered_at="2024-05-01"),
            dict(phase=5, entered_at="2024-06-15 20:00"),
            dict(phase=6, entered_at="2024-06-16"),
        ],
    )
    assert collect_by_key(fact_funnel_position(silver), "position_key", "phase") == {
        20240229: 1,
        20240331: 7,
        20240430: 7,
        20240531: 4,
        20240615: 5,
    }


def test_returning_customer_is_matched_across_name_variants(spark):
    silver = make_silver(
        spark,
        customer_records=[dict(full_name="Ana"), dict(full_name="ANA")],
        quote_headers=[
            dict(customer_id=1, registered_at="2024-05-01"),
            dict(customer_id=2, registered_at="2024-02-01"),
            dict(customer_id=1, registered_at="2024-02-01"),
            dict(customer_id=1, registered_at="2023-01-01", cancelled_at="2023-02-01"),
            dict(customer_id=99),
        ],
    )
    assert collect_by_key(
        fact_quotes(silver), "quote_id", "customer_key", "is_returning"
    ) == {1: (1, 1), 2: (1, 0), 3: (1, 1)}


def test_overdue_instalment_with_multiple_payments_is_counted_once(spark):
    silver = make_silver(
        spark,
        customer_records=[dict()],
        quote_headers=[dict(phase=6, registered_at="2024-06-01")],
        instalments=[
            dict(),
            dict(cancelled_on="2024-03-02"),
            dict(receipt_cancelled_on="2024-03-02"),
        ],
        payments=[dict(amount=10), dict(amount=20), dict(instalment_id=3)],
    )
    won_quotes = collect_by_key(
        fact_won_quotes(silver),
        "quote_id",
        "fact_year",
        "instalment_count",
        "received",
        "overdue_count",
    )
    assert won_quotes == {1: (-1, 2, 30, 1)}


def test_point_in_time_snapshots_exclude_later_changes(spark):
    current_tables = make_current_tables(
        spark,
        quote_headers=[
            dict(phase=7, loss_reason_id=8, cancelled_at="2024-07-01"),
            dict(),
            dict(registered_at="2024-04-01 00:00:01"),
        ],
        quote_phases=[
            dict(phase=2, left_at="2024-05-01"),
            dict(phase=7, entered_at="2024-05-01"),
        ],
    )
    april = datetime(2024, 4, 1)
    june = datetime(2024, 6, 1)
    assert collect_by_key(
        quotes_as_of(current_tables, april),
        "quote_id",
        "phase",
        "loss_reason_id",
        "cancelled_at",
    ) == {
        1: (2, None, None),
        2: (None, None, None),
    }
    assert set(map(tuple, changes_between(current_tables, april, june).collect())) == {
        ("quote_headers", 1, "update"),
        ("quote_headers", 3, "insert"),
        ("quote_phases", 1, "update"),
        ("quote_phases", 2, "insert"),
    }
    with pytest.raises(ValueError):
        changes_between(current_tables, june, april)
