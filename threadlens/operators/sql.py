"""Run user-supplied SQL against named DataFrames."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from threadlens.functions.base import quoted


def run_sql(
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query with each DataFrame in ``tables`` bound to its name.

    The names are defined as common table expressions, so they are scoped to this call and do not
    modify views of the same name. ``parameters`` binds named parameters such as ``:limit``.
    """
    if not tables:
        raise ValueError("bind at least one table")
    # Spark uncaches a DataFrame when its view is dropped, so wrap each one in a no-op filter.
    dataframes = {
        f"table_{i}": table.filter("true") for i, table in enumerate(tables.values())
    }
    ctes = ", ".join(
        f"{_escape_braces(quoted(name))} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, dataframes)
    )
    body = _escape_braces(query.rstrip().removesuffix(";"))
    spark = dataframes["table_0"].sparkSession
    return spark.sql(f"WITH {ctes} (\n{body}\n)", dict(parameters or {}), **dataframes)


def _escape_braces(text: str) -> str:
    """Escape braces so that ``spark.sql`` does not treat them as DataFrame placeholders."""
    return text.replace("{", "{{").replace("}", "}}")
