import uuid
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.delimited import read_multi_delimited
from tallyworks.sources.html_tables import extract_html_table, parse_table_cells
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.comparison import assert_rows

TASK_FAILURE_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture
def files(tmp_path):
    """Write each string to a separate file and return the directory path."""

    def write_files(*texts):
        for index, text in enumerate(texts):
            (tmp_path / f"{index}.txt").write_bytes(text.encode())
        return str(tmp_path)

    return write_files


@pytest.mark.parametrize("separator", [",", "\t"])
def test_csv_round_trip_is_lossless(spark, table, tmp_path, separator):
    timestamp = datetime(2019, 3, 10, 2, 30, 0, 123_456)
    rows = [(text, 0.1 + 0.2, timestamp, text) for text in EDGE_CASE_STRINGS] + [
        (None,) * 4
    ]
    schema = "a string, x double, t timestamp_ntz, z string"
    write_csv(table(rows, schema), f"{tmp_path}/out", separator)
    assert_rows(
        read_csv(spark, f"{tmp_path}/out", schema, separator=separator),
        rows,
        tolerance=0,
    )


def test_csv_drops_index_and_matches_columns_by_name(spark, files):
    path = files(
        "﻿,Start Ts,Note,Uid\r\n0,2018-06-01 10:44:00,x,016879256277535980062\r\n"
    )
    df = read_csv(spark, path, "uid string, start_ts timestamp_ntz", drop_index=True)
    assert_rows(df, [("016879256277535980062", datetime(2018, 6, 1, 10, 44))])


def test_csv_parses_integers_with_zero_fractional_part(spark, files):
    df = read_csv(spark, files("id,n\n9007199254740993.0,-3\n,1\n"), "id bigint, n int")
    assert_rows(df, [(9_007_199_254_740_993, -3), (None, 1)])


def test_csv_reads_empty_strings_and_nan_as_null_in_non_string_columns(spark, files):
    path = files('s,x,d\n"","",""\nNaN,NaN,\n')
    df = read_csv(spark, path, "s string, x double, d date")
    assert_rows(df, [("", None, None), ("NaN", None, None)])


def test_csv_maps_columns_by_position(spark, files):
    df = read_csv(
        spark, files("  who,what.for\n1,a\n"), "id int, name string", by_position=True
    )
    assert_rows(df, [(1, "a")])


@pytest.mark.parametrize(
    ("header", "problem"), [("Start Ts,start_ts", "clash"), ("uid", "lacks")]
)
def test_csv_rejects_duplicate_or_missing_columns(spark, files, header, problem):
    with pytest.raises(ValueError, match=problem):
        read_csv(spark, files(f"{header}\n"), "start_ts string")


@pytest.mark.parametrize(
    "texts", [["a,b\n1,many\n"], ["a,b\n1,2.5\n"], ["a,b\n1,2\n", "b,a\n1,2\n"]]
)
def test_csv_read_fails_on_malformed_values_or_mismatched_headers(spark, files, texts):
    with pytest.raises(TASK_FAILURE_ERRORS):
        read_csv(spark, files(*texts), "a int, b int").collect()


@pytest.mark.parametrize(
    ("last_line", "last_row", "is_split"),
    [
        ('9\t"a ""b"""', (9, 'a "b"'), True),
        ('9\t"a\n1\tb"', (9, "a\n1\tb"), False),
        ("\t", (None, None), False),
    ],
)
def test_large_csv_is_split_unless_it_has_multiline_or_blank_rows(
    spark, files, small_splits, last_line, last_row, is_split
):
    rows = [(n, f"text {n}") for n in range(2_000)]
    path = files(
        "\n".join(["n\ttext", *(f"{n}\t{text}" for n, text in rows), last_line, ""])
    )
    df = read_csv(spark, path, "n int, text string", separator="\t")
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert_rows(df, [*rows, last_row])


def test_multi_delimited_normalizes_header_names(spark, files):
    path = files("Row No, Last  Price\n1,2\nROW_NO\tlast_price\n")
    df = read_multi_delimited(spark, path, "row_no int, last_price int")
    assert_rows(df, [(1, "ok", 2, None)])


def test_multi_delimited_parses_mixed_delimiters_and_flags_malformed_rows(spark, files):
    path = files(
        "id,name\tn\n1, Уезд \t5\n2\t,\n", "id,name\tn\n3,a,b\t5\n4,a\tmany\n5\n"
    )
    assert_rows(
        read_multi_delimited(spark, path, "id int, name string, n int"),
        [
            (1, "ok", " Уезд ", 5, None),
            (2, "ok", None, None, None),
            (3, "broken", None, None, "3,a,b\t5"),
            (4, "broken", None, None, "4,a\tmany"),
            (5, "broken", None, None, "5"),
        ],
    )


def test_extracts_first_html_table_with_matching_id(table):
    # The pages are synthetic, and some are intentionally malformed.
    pages = {
        1: """<!-- <table id="t"><tr><td>comment</td></tr></table> -->
            <table id="other"><tr><td>decoy</td></tr></table>
            <TABLE class=x ID=t><tr><th>Name<th>Place</tr>
            <tr><td><b>Rock</b> &amp; Roll </td><td></td></tr>
            <tr><td><table><tr><td>nested</td></tr></table><td>b<td>extra</table>
            <table id="t"><tr><td>second</td></tr></table>""",
        2: '<table id="t"><tr><th>Name</th></tr><tr><td>cut off',
        3: '<![bogus[ <table id="t"',
        4: "<p>no table</p>",
        5: None,
    }
    assert_rows(
        extract_html_table(
            table(pages.items(), "id int, html string"), "id", "html", "t"
        ),
        [
            (1, 1, "Name", "Rock & Roll "),
            (1, 1, "Place", ""),
            (1, 2, "Name", "nested"),
            (1, 2, "Place", "b"),
            (1, 2, "column_3", "extra"),
            (2, 1, "Name", "cut off"),
        ],
    )


# These pages are intentionally malformed.
@pytest.mark.parametrize(
    ("before", "row", "cells", "problem"),
    [
        ("<![x[ y]]>", "b", [("A", "b")], "unreadable declaration"),
        (
            "",
            f"&#{'9' * 5_000};&#{'0' * 5_000}98;",
            [("A", "\ufffdb")],
            "overlong character",
        ),
        (
            "",
            "b<td>c<td>d",
            [("A", "b"), ("column_2", "c"), ("column_3", "d")],
            "column without",
        ),
    ],
    ids=["declaration", "reference", "surplus_cells"],
)
def test_html_parser_reports_errors_and_continues(before, row, cells, problem):
    page = f"{before}<table id=t><tr><th>A<th>A<tr><td>a<tr><td>{row}<tr><td>z</table>"
    parsed_cells, (error,) = parse_table_cells(page, "t")
    expected = [(1, "A", "a"), *((2, *cell) for cell in cells), (3, "A", "z")]
    assert [
        tuple(cell.values()) for cell in parsed_cells
    ] == expected and error.startswith(problem)
