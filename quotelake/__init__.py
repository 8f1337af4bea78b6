"""A Spark lakehouse for a sales funnel: incremental loads, quality rules, a star schema and board reports."""

__version__ = "0.1.0"
