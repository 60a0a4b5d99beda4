"""Joining the lines of export files back into records, with built-in functions only.

A line with an odd number of quotes opens a quoted field and the next such line closes it. If the
two do not enclose a valid record, the first quote was stray and its line stands alone, so that one
bad record cannot swallow the good ones after it. Whether they do can be told from each line by
itself, so only a few flags per line are ever ordered, and only the lines of a record are gathered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    lag,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from threadlens.functions.csv_text import is_valid_record
from threadlens.ingest.records import FILE_KEY
from threadlens.sources.scratch import materialize


def assemble_records(lines: DataFrame) -> DataFrame:
    """The records in some files' ``text`` lines, which may end in a carriage return.

    ``line`` numbers each file's lines without gaps. A record gets that of its first line as its
    ``record_id`` and says how many ``lines`` it has, of which there may be any number.
    """
    numbers = explode(sequence("record_id", "last_line")).alias("line")
    spans = _find_multiline_records(lines).select(*FILE_KEY, "record_id", numbers)
    members = materialize(spans, "joined-lines")
    place = [*FILE_KEY, "line"]
    in_order = sort_array(collect_list(struct("line", "text")))
    joined = (
        lines.join(members, place)
        .groupBy(*FILE_KEY, "record_id")
        .agg(array_join(in_order.text, "\n").alias("text"), count("*").alias("lines"))
    )
    alone = lines.join(members, place, "anti").select(*place, "text", lit(1))
    text = col("text")
    unended = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return joined.union(alone).withColumn("csv_text", unended).drop("text")


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """The ``record_id`` and ``last_line`` of every record that has several lines."""
    text, quote = col("text"), lit('"')
    is_odd = (octet_length(text) - octet_length(replace(text, quote))) % 2 == 1

    def is_valid(*parts: Column) -> Column:
        return is_valid_record(concat(*parts))

    # Any other line can lie inside a quoted field, and is no obstacle between two of these.
    marks = lines.filter(
        text.contains(quote) & (is_odd | ~is_valid(quote, text, quote))
    ).select(
        *FILE_KEY,
        col("line").alias("last_line"),
        (is_odd & is_valid(text, quote)).alias("opens"),
        (is_odd & is_valid(quote, regexp_replace(text, r"\r\z", ""))).alias("closes"),
    )
    so_far = Window.partitionBy(*FILE_KEY).orderBy("last_line")
    linked = marks.withColumns(
        {
            "mark": row_number().over(so_far),
            "record_id": lag("last_line").over(so_far),
            "fits": col("closes") & lag("opens", default=False).over(so_far),
        }
    )
    # A line that closes one record cannot open the next, so every second fit in a row counts.
    fits_in_a_row = col("mark") - F.max(when(~col("fits"), col("mark"))).over(so_far)
    return linked.withColumn("ends_record", fits_in_a_row % 2 == 1).filter(
        "ends_record"
    )
