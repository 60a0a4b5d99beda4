"""Schemas and type ID constants for the site's tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of posts.post_type_id.
QUESTION = 1
ANSWER = 2

# Values of votes.vote_type_id.
UP_VOTE = 2
DOWN_VOTE = 3
OFFENSIVE_VOTE = 4
FAVORITE_VOTE = 5
SPAM_VOTE = 12
NEGATIVE_VOTE_TYPES = (DOWN_VOTE, OFFENSIVE_VOTE, SPAM_VOTE)

_BOOL = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampNTZType()

_COLUMNS: dict[str, dict[str, DataType]] = {
    "users": {
        "id": _LONG,
        "reputation": _LONG,
        "creation_date": _TIME,
        "display_name": _TEXT,
        "last_access_date": _TIME,
        "website_url": _TEXT,
        "location": _TEXT,
        "about_me": _TEXT,
        "views": _LONG,
        "up_votes": _LONG,
        "down_votes": _LONG,
        "account_id": _LONG,
    },
    "posts": {
        "id": _LONG,
        "post_type_id": _INT,
        "accepted_answer_id": _LONG,
        "creation_date": _TIME,
        "score": _LONG,
        "view_count": _LONG,
        "body": _TEXT,
        "owner_user_id": _LONG,
        "last_editor_user_id": _LONG,
        "last_edit_date": _TIME,
        "last_activity_date": _TIME,
        "title": _TEXT,
        "tags": _TEXT,
        "answer_count": _LONG,
        "comment_count": _LONG,
        "closed_date": _TIME,
        "content_license": _TEXT,
        "favorite_count": _LONG,
        "last_editor_display_name": _TEXT,
        "community_owned_date": _TIME,
        "parent_id": _LONG,
        "owner_display_name": _TEXT,
    },
    "comments": {
        "id": _LONG,
        "post_id": _LONG,
        "score": _LONG,
        "text": _TEXT,
        "creation_date": _TIME,
        "user_id": _LONG,
        "content_license": _TEXT,
        "user_display_name": _TEXT,
    },
    "votes": {
        "id": _LONG,
        "post_id": _LONG,
        "vote_type_id": _INT,
        "creation_date": _TIME,
        "user_id": _LONG,
        "bounty_amount": _LONG,
    },
    "badges": {
        "id": _LONG,
        "user_id": _LONG,
        "name": _TEXT,
        "date": _TIME,
        "class": _INT,
        "tag_based": _BOOL,
    },
    "post_updates": {
        "update_id": _LONG,
        "post_id": _LONG,
        "changed_at": _TIME,
        "is_deleted": _BOOL,
        "post_type_id": _INT,
        "creation_date": _TIME,
        "score": _LONG,
        "view_count": _LONG,
        "owner_user_id": _LONG,
        "title": _TEXT,
        "comment_count": _LONG,
    },
    "posts_mirror": {
        "id": _LONG,
        "title": _TEXT,
        "owner_user_id": _LONG,
        "comment_count": _DOUBLE,
        "view_count": _DOUBLE,
        "score": _DOUBLE,
        "creation_date": _TIME,
        "post_type_id": _INT,
    },
    "dump_records": {
        "record_id": _LONG,
        "table_name": _TEXT,
        "file_id": _LONG,
        "csv_text": _TEXT,
    },
}

# The five export tables and the columns that the report requires from each.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "posts": (
        "id",
        "post_type_id",
        "creation_date",
        "view_count",
        "owner_user_id",
        "title",
        "comment_count",
    ),
    "users": ("id", "display_name", "reputation", "location"),
    "badges": ("name", "date"),
    "comments": ("post_id", "score"),
    "votes": ("post_id", "vote_type_id", "creation_date"),
}
SITE_TABLES = tuple(REQUIRED_COLUMNS)


class MissingColumnsError(ValueError):
    """Raised when required columns are missing. Each is reported as ``table.column``."""

    def __init__(self, columns: Iterable[str]):
        super().__init__(f"missing columns: {', '.join(sorted(columns))}")


def schema_of(table: str, *columns: str) -> StructType:
    """Return a table's declared schema, optionally restricted to the given columns."""
    types = _COLUMNS[table]
    return StructType([StructField(name, types[name]) for name in columns or types])


def export_name(name: str) -> str:
    """Convert a table or column name to export casing: ``post_type_id`` becomes ``PostTypeId``."""
    return name.title().replace("_", "")
