"""Validate the primary keys of a loaded export and publish its tables for analysis."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from threadlens.ingest.loader import LoadedExport
from threadlens.operators.columns import union_by_name
from threadlens.operators.joins import lookup
from threadlens.schemas import SITE_TABLES
from threadlens.session import run_together
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import write_table

# These tables' ids are join keys downstream, so duplicates would be double-counted.
_KEYED_TABLES = ("posts", "users")


def find_invalid_ids(loaded: LoadedExport) -> DataFrame:
    """Return each null or duplicate post or user ``id``, with its ``table_name`` and ``rows``."""
    ids = union_by_name(
        loaded.table(name).select(lit(name).alias("table_name"), "id")
        for name in _KEYED_TABLES
    )
    counts = ids.groupBy("table_name", "id").agg(count("*").alias("rows"))
    return counts.filter("id IS NULL OR rows > 1")


def drop_invalid_ids(
    loaded: LoadedExport, invalid_ids: DataFrame
) -> dict[str, DataFrame]:
    """Return the five tables, dropping every post and user row with an invalid id."""
    tables = {name: loaded.table(name).drop("source_file") for name in SITE_TABLES}
    for name in _KEYED_TABLES:
        ids_to_drop = invalid_ids.filter(col("table_name") == name).select("id")
        tables[name] = lookup(
            tables[name].filter(isnotnull("id")), ids_to_drop, ["id"], "anti"
        )
    return tables


def publish_tables(loaded: LoadedExport, data_dir: str) -> DataFrame:
    """Write the validated tables to a new data folder for the named jobs; return dropped ids."""
    invalid_ids = materialize(find_invalid_ids(loaded), "bad-ids")
    tables = drop_invalid_ids(loaded, invalid_ids)
    writes = (partial(write_table, df, data_dir, name) for name, df in tables.items())
    run_together(invalid_ids.sparkSession, *writes)
    return invalid_ids
