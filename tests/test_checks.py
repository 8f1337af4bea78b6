"""Data quality checks must pass on valid layers, and an injected defect must fail exactly the relevant checks."""

import shutil

import pytest
from quotelake.lake import open_current
from quotelake.quality.constraints import MASTER_DATA_CONSTRAINTS, check_constraints
from quotelake.settings.bands import load_acceptance_bands
from tests.support.rows import make_current_tables


def get_failed_checks(checks_df, *key_columns):
    return {
        row[0] if len(key_columns) == 1 else tuple(row)
        for row in checks_df.filter("NOT ok").select(*key_columns).collect()
    }


def replace_column(column, expression):
    return lambda df: df.selectExpr(f"* EXCEPT ({column})", f"{expression} AS {column}")


def filter_rows(condition):
    return lambda df: df.filter(condition)


def duplicate_rows(condition):
    return lambda df: df.union(df.filter(condition))


def test_master_data_constraints_apply_only_to_their_registry_kind(spark):
    current_tables = make_current_tables(
        spark,
        registry=[
            dict(id=1, kind="unit", code="SP"),
            dict(id=2, kind="staff", code="SP", subtype="VENDEDOR", unit_id=1),
            dict(id=3, kind="staff", code="ana", subtype="vendedor", unit_id=2),
            *(
                dict(id=key, kind="staff", code=code)
                for key, code in ((4, "ana"), (5, "ana"), (6, None), (7, None))
            ),
            dict(id=8, kind="phase", sort_order=1, subtype="ABERTO"),
        ],
        quote_headers=[
            dict(designer_id=2),
            dict(designer_id=1, channel_id=99, phase=8, quote_type=5),
        ],
    )
    checks_df = check_constraints(current_tables, MASTER_DATA_CONSTRAINTS)
    assert dict(get_failed_checks(checks_df, "constraint_name", "violations")) == {
        "staff.code": 2,
        **dict.fromkeys(
            [
                "staff.subtype",
                "staff.unit_id",
                "designer_id",
                "channel_id",
                "phase",
                "quote_type",
            ],
            1,
        ),
    }


def test_valid_source_has_no_constraint_violations(spark, clean_export):
    assert (
        get_failed_checks(
            check_constraints(open_current(spark, clean_export)), "constraint_name"
        )
        == set()
    )


def test_rejects_acceptance_band_with_inverted_bounds(tmp_path):
    assert len(load_acceptance_bands()) == 46
    bands_path = tmp_path / "bands.csv"
    bands_path.write_text("family,check_name,check_year,low,high\nvolume,items,0,2,1\n")
    with pytest.raises(ValueError, match="items"):
        load_acceptance_bands(str(bands_path))
