from datetime import datetime

import pytest
from pyspark.sql.functions import expr, transform
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from threadlens.functions import csv_text, dates, forum, numbers, text


def check(spark, expression, cases, input_type="string"):
    """Assert that ``expression`` maps each key of ``cases``, given as column ``x``, to its value."""
    df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
    assert (
        dict(zip(cases, (row[0] for row in df.select(expression).collect()))) == cases
    )


def test_date_functions_preserve_wall_clock_time_in_dst_gap(spark):
    gap_timestamp = datetime(2017, 10, 15, 0, 30, 0, 250_000)
    after_gap = expr("TIMESTAMP_NTZ '2017-10-15 01:30:01'")
    for expression, expected in [
        (dates.year_text("x"), "2017"),
        (dates.month_text("x"), "2017-10"),
        (dates.day_text("x"), "2017-10-15"),
        (dates.format_iso_timestamp("x"), "2017-10-15T00:30:00.25"),
        (dates.seconds_between("x", after_gap), 3600),
        (dates.time_bucket(after_gap, 1800) - dates.time_bucket("x", 1800), 2),
    ]:
        check(spark, expression, {gap_timestamp: expected, None: None}, "timestamp_ntz")


def test_year_text_zero_pads_to_four_digits(spark):
    check(spark, dates.year_text("x"), {datetime(987, 6, 5): "0987"}, "timestamp_ntz")


def test_slice_text_counts_code_points_with_inclusive_bounds(spark):
    accented = "e\N{COMBINING ACUTE ACCENT}"
    cases = {
        "abcde": "bc",
        f"\N{COMPASS}{accented}!": accented,
        "ab": "b",
        "a": "",
        None: None,
    }
    check(spark, text.slice_text("x", 2, 3), cases)
    check(spark, text.slice_text("x", -1, 2), {"abcde": "ab"})
    check(spark, text.slice_text("x", 3, 1), {"abcde": ""})


def test_normalize_label_normalizes_unicode_case_and_whitespace_but_keeps_accents(
    spark,
):
    cases = {
        " KO\N{COMBINING DIAERESIS}LN,\N{NO-BREAK SPACE}\t DE\N{IDEOGRAPHIC SPACE}": "köln, de",
        "Koln": "koln",
        "null": "null",
        " \n": None,
        None: None,
    }
    check(spark, text.normalize_label("x"), cases)


def test_words_strips_html_and_keeps_non_latin_scripts(spark):
    cases = {
        '<p class="a">Rail &amp; ЖД, 2 < 3</p>': ["rail", "жд", "2", "3"],
        None: [],
    }
    check(spark, text.words("x"), cases)


def test_parse_tags_deduplicates_and_lowercases_without_trimming(spark):
    cases = {"<B><a><b>": ["b", "a"], "<><<c>>< d><e": ["c", " d"], "": [], None: []}
    check(spark, forum.parse_tags("x"), cases)


def test_to_integer_truncates_toward_zero_and_returns_null_on_overflow(spark):
    cases = {
        2.5: 2,
        -0.75: 0,
        -2147483648.9: -(2**31),
        2.0**31: None,
        float("inf"): None,
    }
    check(spark, numbers.to_integer("x"), cases, "double")


def test_csv_fields_are_split_and_unquoted(spark):
    cases = {
        'a,"b,""c""\n",': ["a", 'b,"c"\n', ""],
        ' a ,"\\"': [" a ", "\\"],
        "": [""],
        '"' + '""' * 100_000 + '"': ['"' * 100_000],
    }
    check(spark, transform(csv_text.split_raw_fields("x"), csv_text.unquote), cases)
    check(spark, csv_text.is_valid_record("x"), dict.fromkeys(cases, True))


def test_stray_quotes_and_line_breaks_are_invalid(spark):
    # Synthetic, deliberately malformed records.
    malformed_records = ['"a', 'a"b', '"a"b', ' "a"', "a\nb", "a\n", "a\r"]
    check(spark, csv_text.is_valid_record("x"), dict.fromkeys(malformed_records, False))


@pytest.mark.parametrize(
    "data_type, readable, missing_or_unreadable",
    [
        (StringType(), {"": "", " NA": " NA"}, ["NA"]),
        (
            IntegerType(),
            {"-007": -7},
            ["", "NA", "+7", " 7", "7\n", "7.0", "2147483648"],
        ),
        (BooleanType(), {"True": True, "False": False}, ["", "true", "1"]),
        (
            TimestampNTZType(),
            {
                "2020-02-29": datetime(2020, 2, 29),
                "2018-11-04T00:00:00.000001": datetime(2018, 11, 4, 0, 0, 0, 1),
            },
            [
                "2020",
                "2021-02-30",
                "2020-01-01T00:00",
                "2020-01-01T00:00:00Z",
                "2020-1-1",
            ],
        ),
    ],
)
def test_parse_value_accepts_only_strict_formats(
    spark, data_type, readable, missing_or_unreadable
):
    cases = readable | dict.fromkeys(missing_or_unreadable)
    check(spark, csv_text.parse_value("x", data_type), cases)


def test_parse_value_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="binary"):
        csv_text.parse_value("x", BinaryType())
