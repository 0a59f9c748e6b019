"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the dash-separated column values, treating nulls as empty strings."""
    return F.expr(surrogate_key_sql(*columns))


def surrogate_key_sql(*columns: str) -> str:
    string_exprs = ", ".join(f"coalesce(string({name}), '')" for name in columns)
    return f"md5(concat_ws('-', {string_exprs}))"
