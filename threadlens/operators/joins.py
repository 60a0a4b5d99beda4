"""Many-to-one joins that handle key skew on the many side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadlens.operators.columns import rename, require_columns
from threadlens.operators.sizing import fits_broadcast, shuffle_if_large
from threadlens.operators.skew import SALT, find_hot_keys

_JOIN_TYPES = ("inner", "left", "semi", "anti")


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    sample_from: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key.

    ``on`` lists shared join keys or maps key names in ``df`` to those in ``table``; the result
    keeps the keys from ``df``. A table within the broadcast threshold is left for Spark to
    broadcast. Otherwise, hot keys in ``df`` are salted. Detecting them evaluates ``df``; if that is
    expensive, pass a cheaper DataFrame with the same keys as ``sample_from``.

    Set ``packed`` for highly compressed tables, such as IDs and counts, to compare their much
    larger in-memory size against the threshold.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}, not {how!r}")
    join_keys = normalize_join_keys(on)
    require_equal_types(df, table, join_keys)
    sample_source_df = df if sample_from is None else sample_from
    if not fits_broadcast(table, packed) and (
        hot_keys := find_hot_keys(sample_source_df, list(join_keys))
    ):
        df = hot_keys.spread(df, list(join_keys))
        table = hot_keys.replicate(table, list(join_keys.values()))
        join_keys[SALT] = SALT
    if packed:
        table = shuffle_if_large(table)
    right_aliases = {
        right_key: f"_their_{right_key}" for right_key in join_keys.values()
    }
    key_pairs = [
        (col(left_key), col(right_aliases[right_key]))
        for left_key, right_key in join_keys.items()
    ]
    conditions = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]
    return df.join(rename(table, right_aliases), conditions, how).drop(
        SALT, *right_aliases.values()
    )


def suffix_conflicting_columns(
    tables: Mapping[str, DataFrame], keep: Sequence[str] = ()
) -> list[DataFrame]:
    """Append ``_<table>`` to column names shared by multiple tables, to disambiguate a join.

    Columns in ``keep``, such as a shared join key, are not renamed.
    """
    names = [name for table in tables.values() for name in table.columns]
    conflicts = {name for name in names if names.count(name) > 1} - set(keep)
    return [
        rename(
            table, {name: f"{name}_{suffix}" for name in conflicts & set(table.columns)}
        )
        for suffix, table in tables.items()
    ]


def normalize_join_keys(on: Sequence[str] | Mapping[str, str]) -> dict[str, str]:
    """Return a mapping from left to right join key names."""
    return dict(on) if isinstance(on, Mapping) else {key: key for key in on}


def require_equal_types(
    df: DataFrame, table: DataFrame, join_keys: Mapping[str, str]
) -> None:
    """Validate that the join keys exist on both sides and have matching types.

    Equal values of different types hash differently, so their salts would not match.
    """
    require_columns(df, join_keys)
    require_columns(table, join_keys.values())
    left_types = dict(df.dtypes)
    right_types = dict(table.dtypes)
    for left_key, right_key in join_keys.items():
        if left_types[left_key] != right_types[right_key]:
            raise TypeError(
                f"cannot join {left_key} {left_types[left_key]} with {right_key} {right_types[right_key]}"
            )
