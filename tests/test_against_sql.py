"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.plain_sql import PlainSql
from quotelake.query_index import discover_queries
from tests.support.comparison import assert_same_rows, get_physical_plan, run_sql

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|Python|Pandas")
STATEMENTS = PlainSql()
QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
PLANS_AND_LAYER_CHECKS = [
    *(
        name
        for name in QUERIES_WITH_SQL
        if QUERIES[name].__module__ != "quotelake.jobs.queries"
    ),
]
ALWAYS_NONEMPTY_QUERIES = [
    *(name for name in QUERIES_WITH_SQL if name.endswith("_checks")),
]
CASES = [
    *((name, "sample_export") for name in QUERIES_WITH_SQL),
    *((name, "odd_export") for name in PLANS_AND_LAYER_CHECKS),
    *((name, "empty_export") for name in ALWAYS_NONEMPTY_QUERIES),
]


def compare(spark, name, export):
    result = QUERIES[name](spark, export)
    assert_same_rows(result.toArrow(), run_sql(STATEMENTS.statement(name), export))
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query on small tables underutilizes the cores."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, export): pool.submit(
                compare, spark, name, request.getfixturevalue(export)
            )
            for name, export in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
