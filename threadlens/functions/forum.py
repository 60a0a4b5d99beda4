"""Domain-specific expressions for post types, negative votes, tags and periods."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from threadlens.functions.base import ColumnOrName
from threadlens.functions.dates import in_years
from threadlens.schemas import ANSWER, NEGATIVE_VOTE_TYPES, QUESTION

PERIOD_NAMES = ("before", "during", "after")


@dataclass(frozen=True)
class Periods:
    """The years classified as during and after an event.

    All other years, including later and unknown ones, are classified as before.
    """

    during: tuple[int, ...]
    after: tuple[int, ...]

    def __post_init__(self) -> None:
        if overlap := sorted(set(self.during) & set(self.after)):
            raise ValueError(f"years cannot be both during and after: {overlap}")

    def of_time(self, timestamp: ColumnOrName) -> Column:
        """Return the name of the period that a timestamp belongs to."""
        return (
            when(in_years(timestamp, self.during), "during")
            .when(in_years(timestamp, self.after), "after")
            .otherwise("before")
        )


# The years that the report treats as the COVID pandemic and its aftermath.
PANDEMIC = Periods(during=(2019, 2020, 2021), after=(2022,))


def is_question() -> Column:
    """Check whether a ``posts`` row is a question."""
    return col("post_type_id") == QUESTION


def is_answer() -> Column:
    """Check whether a ``posts`` row is an answer."""
    return col("post_type_id") == ANSWER


def is_negative(vote_types: Sequence[int] = NEGATIVE_VOTE_TYPES) -> Column:
    """Check whether a ``votes`` row is a negative vote."""
    return col("vote_type_id").isin(*vote_types)


def parse_tags(tags: ColumnOrName = "tags") -> Column:
    """Parse a string like ``<flying><bags>`` into distinct lowercase tags; empty for null."""
    text = lower(coalesce(tags, lit("")))
    return array_distinct(regexp_extract_all(text, lit("<([^<>]++)>"), 1))
