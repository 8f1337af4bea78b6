"""Test data quality findings and acceptance checks against hand-calculated results on a small dataset."""

import pytest

from quotelake.quality import queries
from tests.support.rows import collect_normalized_rows, write_export

# The as-of time is noon on 31 December 2025. Quote 1 is exactly 180 days old; quote 3 is exactly 60 days old and
# was won exactly 45 days ago. Quotes 2 and 4 fall one second short of those respective thresholds.
TABLES = {
    "registry": [dict(id=7, kind="channel", code="WEB"), dict(id=8, kind="channel")],
    "customer_records": [
        dict(full_name=name)
        for name in ("Ana Sá", "Łucja", " ANA\tSA", "Lucja", "Ana Sá")
    ],
    "customer_addresses": [
        dict(postcode="", district=""),
        dict(),
        dict(address_type="obra", postcode="01000-000"),
    ],
    "quote_headers": [
        dict(
            phase=6,
            registered_at="2025-07-04 12:00",
            finished_at="1900-01-01",
            seller_pct=2,
            seller_fee=6,
            net=80,
        ),
        dict(
            phase=7,
            registered_at="2025-07-04 12:00:01",
            finished_at="2025-07-01",
            gross=0,
            net=0,
            channel_id=8,
        ),
        dict(
            phase=6,
            registered_at="2025-11-01 12:00:00",
            finished_at="2025-11-16 12:00",
            gross=200,
            net=120,
        ),
        dict(
            phase=6,
            registered_at="2025-11-01 12:00:01",
            gross=200,
            net=100,
            customer_id=2,
            seller_id=3,
        ),
        dict(
            registered_at="2025-12-30",
            gross=400,
            customer_id=3,
            channel_id=7,
            objective="Indicação: Caio.",
        ),
        dict(
            registered_at="2025-12-31 12:00:00",
            quote_type=2,
            cancelled_at="2025-12-31 12:00:00",
        ),
    ],
    "quote_items": [
        dict(quote_id=1, line_total="99.95"),
        dict(quote_id=3, line_total="199.94"),
        dict(quote_id=4, line_total=150),
        dict(quote_id=4, line_total=50, cancelled_at="2025-11-02"),
    ],
    "quote_phases": [
        dict(quote_id=1, phase=6, entered_at="2025-07-05"),
        dict(quote_id=2, phase=7, entered_at="2025-08-03"),
        dict(quote_id=2, phase=3, entered_at="2025-08-03"),
        dict(quote_id=3, phase=6, entered_at="2025-11-16 12:00:00"),
        dict(quote_id=4, phase=6, entered_at="2025-11-16 12:00:01"),
    ],
    "quote_stages": [dict(quote_id=1, cancelled_at="2025-08-01")],
    "follow_ups": [dict(quote_id=1), dict(quote_id=1)],
    "quote_audit": [
        dict(id=1, row_version=10, loaded_at="2025-01-01", new_text="1,00"),
        dict(id=2, row_version=20, loaded_at="2025-01-01", new_text="9,00"),
        dict(id=1, row_version=15, loaded_at="2025-01-02", new_text="10,00"),
        dict(id=1, row_version=15, loaded_at="2025-01-02", new_text="10,00"),
        dict(id=3, row_version=16, loaded_at="2025-01-02"),
        dict(id=3, row_version=30, loaded_at="2025-01-03"),
    ],
    "instalments": [
        dict(due_on="2025-12-30"),
        dict(due_on="2025-12-31"),
        dict(due_on="2024-12-01", is_paid=True),
    ],
    "payments": [
        dict(paid_on="2026-01-04"),
        *[dict(instalment_id=3, paid_on="2024-12-07")] * 2,
    ],
    "commissions": [
        dict(pct=2),
        dict(pct=3),
        dict(commission_type="PARCEIRO"),
        dict(quote_id=404),
    ],
}

EXPECTED_FINDINGS = {
    queries.finding_sentinel_close: [(6, 3, 1), (7, 1, 0)],
    queries.finding_early_close: [
        (2, 1, "2025-07-04 12:00:01", "2025-07-01 00:00:00", -3)
    ],
    queries.finding_header_vs_items: [(2025, 5, 3, 1)],
    queries.finding_spelling_duplicates: [("ana sa", 3, "Ana Sá |  ANA\tSA | Ana Sá")],
    queries.finding_address_gaps: [("OBRA", 2, 1, 1), ("obra", 1, 0, 1)],
    queries.finding_free_text_partner: [("N/D", 1, 0), ("WEB", 1, 1)],
    queries.finding_out_of_scope: [(1, 5, 0), (2, 0, 1)],
    queries.finding_phase_vs_trail: [(3, 1, 1, 2)],
    queries.finding_won_gaps: [(2025, 3, 2, 2, 2)],
    queries.finding_commission_rate: [("PARCEIRO", 1, 0), ("VENDEDOR", 2, 1)],
    queries.finding_overdue_instalments: [(2024, 1, 0, 1), (2025, 2, 1, 0)],
    queries.finding_money_as_text: [("vl_total_liquido", 3, "10,00", "9,00")],
}

# Only checks with a non-null value are listed; all others have a zero denominator.
EXPECTED_MEASUREMENTS = {
    queries.source_volume_checks: dict(quotes=5, sellers=2, items=4, audit_rows=3),
    queries.source_funnel_checks: dict(conversion=1 / 1),
    queries.source_value_checks: dict(
        gross_median=200,
        gross_p90=340,
        won_net_median=100,
        discount=1 - 300 / 500,
        seller_fee_share=6 / 300,
        days_to_win=15,
        days_to_lose=30,
        recurrent_share=1 / 3,
    ),
    queries.source_dirt_checks: dict(
        sentinel_close=1 / 4,
        early_close=1 / 4,
        zero_value=1 / 5,
        no_follow_up=4 / 5,
        won_without_stages=1 / 2,
    ),
    queries.source_integrity_checks: dict(
        item_mismatch=3 / 5,
        close_date_coherent=4 / 5,
        no_items=3 / 6,
        won_without_receipt=2 / 3,
        won_without_commission=1 / 2,
        phase_matches_trail=3 / 4,
    ),
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("findings"), TABLES)


@pytest.mark.parametrize("query", EXPECTED_FINDINGS)
def test_finding_returns_expected_rows(spark, export, query):
    assert collect_normalized_rows(query(spark, export)) == EXPECTED_FINDINGS[query]


@pytest.mark.parametrize("query", EXPECTED_MEASUREMENTS)
def test_acceptance_check_age_thresholds_are_inclusive(spark, export, query):
    checks = query(spark, export).collect()
    observed = {
        row.check_name: row.observed for row in checks if row.observed is not None
    }
    assert observed == pytest.approx(EXPECTED_MEASUREMENTS[query])
    assert {row.check_name for row in checks if row.ok} == {
        "days_to_win"
    } & EXPECTED_MEASUREMENTS[query].keys()


def test_late_arriving_version_is_lost_only_if_not_superseded(spark, export):
    audit_df = queries.late_version_audit(spark, export).filter(
        "table_name = 'quote_audit'"
    )
    assert [row[2:] for row in collect_normalized_rows(audit_df)] == [
        (2, None, 0, 0),
        (2, 20, 2, 1),
        (1, 20, 0, 0),
    ]


def test_follow_up_finding_applies_100_quote_minimum_per_seller_name(spark, tmp_path):
    tables = {
        "registry": [
            dict(id=key, kind="staff", title=title)
            for key, title in ((2, "Rui"), (3, "Rui"), (4, "Eva"))
        ],
        "quote_headers": [
            dict(seller_id=key)
            for key, count in ((2, 60), (3, 40), (4, 99))
            for _ in range(count)
        ],
        "follow_ups": [dict(quote_id=key) for key in (1, 1, 61)],
    }
    assert collect_normalized_rows(
        queries.finding_no_follow_up(spark, write_export(tmp_path, tables))
    ) == [("Rui", 100, 0.98)]
