"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring,
    trim,
)

from threadlens.functions.base import ColumnOrName

# Spark has no built-in Unicode (NFC) normalization, so use the ICU normalizer that it bundles.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def slice_text(text: ColumnOrName, start: int, stop: int) -> Column:
    """Return the code points from ``start`` to ``stop`` (1-based, inclusive)."""
    start = max(start, 1)
    return substring(text, start, max(stop - start + 1, 0))


def normalize_label(text: ColumnOrName) -> Column:
    """Normalize Unicode form, case and whitespace, returning null if the result is empty."""
    non_null_text = coalesce(text, lit(""))
    composed = java_method(lit(_NORMALIZER), lit("compose"), non_null_text, lit(False))
    single_spaced = regexp_replace(lower(composed), r"(?U)\s+", " ")
    return nullif(trim(single_spaced), lit(""))


def words(*texts: ColumnOrName) -> Column:
    """Tokenize HTML text in any script into lowercase words, stripping tags and entities."""
    plain_text = regexp_replace(
        concat_ws(" ", *texts), r"</?[A-Za-z][^<>]*+>|&#?\w++;", " "
    )
    return regexp_extract_all(lower(plain_text), lit(r"[\p{L}\p{M}\p{N}]++"), 0)
