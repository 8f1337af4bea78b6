"""Registry of the library's built-in queries, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from quotelake.jobs import queries as job_queries
from quotelake.plans import queries as plan_queries
from quotelake.quality import queries as quality_queries
from quotelake.reports import queries as report_queries

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules whose first parameters are ``spark`` and ``folder``."""
    return {
        name: function
        for module in (report_queries, plan_queries, quality_queries, job_queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(query).parameters.items())[2:])


def parse_parameters(query: Query, raw_values: Mapping[str, str]) -> dict[str, object]:
    """Parse string parameter values into the types declared in the query's signature."""
    parameters = _get_query_parameters(query)
    if not raw_values.keys() <= parameters.keys():
        raise ValueError(
            f"the parameters of {query.__name__} are: {', '.join(parameters) or 'none'}"
        )
    parsers = {int: int, datetime: datetime.fromisoformat}
    return {
        name: parsers.get(parameters[name].annotation, str)(value)
        for name, value in raw_values.items()
    }


def describe_queries() -> str:
    """Return help text listing each query with its parameters, defaults and docstring."""
    lines = []
    for name, query in discover_queries().items():
        defaults = [
            f"{parameter.name}={parameter.default}"
            for parameter in _get_query_parameters(query).values()
        ]
        lines += ["  ".join([name, *defaults]), f"    {inspect.getdoc(query)}"]
    return "\n".join(lines)
