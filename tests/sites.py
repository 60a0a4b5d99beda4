"""Small site datasets for tests. All names, text and malformed records are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from threadlens.schemas import REQUIRED_COLUMNS, SITE_TABLES, export_name, schema_of

ALL_TABLES = (*SITE_TABLES, "post_updates", "posts_mirror", "dump_records")

TEXTS = [
    "",
    " ",
    "NA",
    "Visa",
    "visa",
    " Visa\u00a0 ",
    "caf\u00e9",
    "cafe\u0301",
    'a "b", c',
    '"',
    "ends in \\",
    "two\nlines\r\nor\rthree",
    "\U0001f9ed a title that runs well past thirty characters",
    "\uff5e",
]
TAGS = [
    "",
    "<a><b>",
    "<B><a><b>",
    "<c>",
    "<a><c><d>",
    "<><a",
    "<<d>>< a>",
    "<\u00c9><\uff5e><e>",
]

# Year and period boundaries, plus two midnights in DST gaps of the test session's time zone.
BOUNDARY_TIMESTAMPS = [
    datetime(2016, 2, 29),
    datetime(2017, 10, 15),
    datetime(2018, 11, 4),
    datetime(2019, 1, 1),
    datetime(2021, 11, 4),
    datetime(2022, 1, 1),
    datetime(2023, 1, 1),
]
ONE_MICROSECOND = timedelta(microseconds=1)
DURATIONS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(30),
]

MALFORMED_RECORDS = [
    '1,"never closed',
    '1,stray"quote',
    '"a"b,2',
    "1\n2",
    "",
    "1",
    "1,2\r",
    "," * 40,
]
BAD_NUMBERS = ["n/a", "12.5", " 7", "+7", "1e3", "9" * 20]
BAD_TIMESTAMPS = ["2021-02-30", "2020", "2020-01-01 24:00:00"]


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing values with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema_of(table)))


def write_site(site_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``site_dir`` as Parquet. Tables not provided are written empty."""
    for name in ALL_TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), site_dir / f"{name}.parquet"
        )
    return str(site_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with nulls, ties, duplicates, boundary dates, orphans and hot keys."""
    rng = random.Random(seed)
    id_offset = 2**33

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def choice_or_null(values):
        return maybe_null(rng.choice(values))

    def random_foreign_key(max_id):
        return maybe_null(
            id_offset + (1 if rng.random() < 1 / 3 else rng.randint(1, max_id + 3))
        )

    def random_timestamp():
        return maybe_null(
            rng.choice(BOUNDARY_TIMESTAMPS)
            + rng.choice(DURATIONS)
            + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
        )

    def make_row(table, **overrides):
        generators = {
            "string": lambda: choice_or_null(TEXTS),
            "bigint": lambda: choice_or_null([-2, 0, 1, 1, 2, 3, 70_000, 2**31]),
            "int": lambda: choice_or_null([1, 1, 2, 2, 2, 5]),
            "boolean": lambda: choice_or_null([True, False, False]),
            "timestamp_ntz": random_timestamp,
        }
        values = {
            f.name: generators[f.dataType.simpleString()]() for f in schema_of(table)
        }
        for name in values:
            if name.endswith("user_id"):
                values[name] = random_foreign_key(30)
            elif name in ("post_id", "parent_id", "accepted_answer_id"):
                values[name] = random_foreign_key(120)
        return values | overrides

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 3)

    users = [make_row("users", id=id_offset + n) for n in range(1, 31)]
    posts = [
        make_row("posts", id=id_offset + n, tags=choice_or_null(TAGS))
        for n in range(1, 121)
    ]
    posts[0] |= {
        "post_type_id": 1,
        "creation_date": BOUNDARY_TIMESTAMPS[3],
        "owner_user_id": id_offset + 1,
    }
    comments = [make_row("comments", id=n) for n in range(250)]
    redelivered_comments = [
        comment | {"score": choice_or_null([-5, 4])}
        for comment in rng.sample(comments, 60)
    ]
    updates = [
        make_row(
            "post_updates", update_id=n, post_id=random_foreign_key(120) or id_offset
        )
        for n in range(150)
    ]
    vote_types = [1, 2, 2, 3, 3, 3, 4, 5, 8, 9, 12]
    mirror = [
        {name: post[name] for name in schema_of("posts_mirror").names}
        for post in posts[5:]
    ]
    for mirror_row in rng.sample(mirror, 40):
        edge_case_floats = [
            float("nan"),
            float("inf"),
            -0.0,
            -0.75,
            2.5,
            2147483647.9,
            -2147483649.0,
        ]
        mirror_row[rng.choice(["score", "view_count", "comment_count"])] = (
            choice_or_null(edge_case_floats)
        )
    for mirror_row in rng.sample(mirror, 15):
        mirror_row |= rng.choice(
            [
                {"title": choice_or_null(TEXTS)},
                {"creation_date": random_timestamp()},
                {"id": random_foreign_key(200)},
            ]
        )
    tables = {
        "users": users,
        "posts": posts,
        "comments": with_duplicates(comments) + redelivered_comments,
        "votes": with_duplicates(
            [
                make_row("votes", id=n, vote_type_id=choice_or_null(vote_types))
                for n in range(500)
            ]
        ),
        "badges": with_duplicates([make_row("badges", id=n) for n in range(200)]),
        "post_updates": with_duplicates(updates),
        "posts_mirror": with_duplicates(mirror) + [{}, {}],
    }
    return tables | {"dump_records": _build_dump_records(tables, rng)}


def _build_dump_records(
    tables: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    """Serialize the tables as CSV records, injecting bad headers, records and values."""

    def format_field(value):
        if value is None:
            return rng.choice(["NA", '"NA"', ""])
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        if rng.random() < 0.03:
            return rng.choice(BAD_NUMBERS + BAD_TIMESTAMPS)
        return (
            value.isoformat(rng.choice("T "))
            if isinstance(value, datetime)
            else str(value)
        )

    def build_file(columns, rows):
        header = ",".join(
            rng.choice(["{}", '"{}"']).format(export_name(name)) for name in columns
        )
        records = [
            ",".join(format_field(row.get(name)) for name in columns) for row in rows
        ]
        if rows:
            records += MALFORMED_RECORDS
        return [header, *rng.sample(records, len(records))]

    files = [("posts", ["Id,Flag,Ratio", "1,T,.5", "+2,false,1e3", "NA,,7."])]
    for table in SITE_TABLES:
        columns, rows = schema_of(table).names, tables[table]
        required = list(REQUIRED_COLUMNS[table])
        variants = [
            build_file(columns, rows[::2]),
            build_file(
                [*rng.sample(columns, len(columns)), "note", required[0]], rows[1::2]
            ),
            build_file(required, rows[:3]),
            build_file(required[1:-1] + ["note"], rows[:3]),
            build_file(columns, []),
            ['Id,"unclosed', "1,2"],
        ]
        files += [(export_name(table), records) for records in variants]
    file_records = [
        {"table_name": table, "file_id": file_index % 7 - 1, "csv_text": text}
        for file_index, (table, records) in enumerate(files)
        for text in records
    ]
    dump_records = [
        record | {"record_id": 3 * n} for n, record in enumerate(file_records)
    ]
    return rng.sample(dump_records, len(dump_records))
