"""Tests for writing and parsing wide CSV tables as arrays. All data is synthetic, and some is deliberately malformed."""

import pytest
from py4j.protocol import Py4JJavaError

from tallyloom.operators.bands import is_parquet_scan
from tallyloom.sources import csv_files
from tallyloom.sources.csv_files import read_csv, write_csv
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.stages import prepare_parquet_inputs
from tallyloom.sources.tables import read_table, read_table_columns
from tests.support import create_df

NUMBERS = [
    0.0,
    -0.0,
    7.0,
    -1e7,
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
    float("nan"),
    float("-inf"),
    None,
]
HEADER = "a,ID,731054e27\n"


def collect_row_reprs(df):
    return sorted(repr(tuple(row)) for row in df.collect())


def write_and_parse_csv(spark, input_dir, second_file_text):
    """Write a plain CSV file and one with the given text, convert them to Parquet and return the source directories."""
    (input_dir / "value_test.csv").mkdir()
    (input_dir / "value_test.csv" / "1.csv").write_text(
        HEADER + "0.0,000123,-0.0\r\n\n,12345e678,NaN\n1.5E7,,0.1\n" * 3
    )
    (input_dir / "value_test.csv" / "2.csv").write_text(second_file_text)
    return prepare_parquet_inputs(
        str(input_dir), Outputs(spark, str(input_dir / "out")), ["value_test"]
    )


@pytest.mark.parametrize("texts", [["007", 'a,"b"', " ü ", None], ["two\nlines"], []])
def test_wide_table_is_written_as_text_lines_and_round_trips_exactly(
    spark, tmp_path, monkeypatch, texts
):
    monkeypatch.setattr(csv_files, "MANY_DOUBLES", 3)
    rows = [(x, text, y, x) for text in texts for x in NUMBERS for y in NUMBERS]
    df = create_df(spark, "a double, id string, b double, c double", rows).repartition(
        3
    )
    write_csv(df, str(tmp_path / "table"))
    round_trip_df = read_csv(spark, str(tmp_path / "table"), df.schema)
    assert collect_row_reprs(round_trip_df) == collect_row_reprs(df) and list(
        tmp_path.glob("table/*.txt")
    )
    assert csv_files.read_header(spark, str(tmp_path / "table")) == df.columns


@pytest.mark.parametrize(
    ("second_file", "is_packed"),
    [
        (HEADER + "5e-324,NaN,2\n3, ü ,\n", True),
        (HEADER + '1,"x",2\n', False),
        (HEADER + '1,"x,y",2\n', False),
        (HEADER + "Inf,x, 2\n", False),
        (HEADER.lower() + "1,x,2\n", False),
    ],
)
def test_only_plain_files_are_packed_and_results_always_match_csv_reader(
    spark, tmp_path, second_file, is_packed
):
    source_dirs = write_and_parse_csv(spark, tmp_path, second_file)
    actual_df, expected_df = (
        read_table(spark, source, "value_test")
        for source in (source_dirs, str(tmp_path))
    )
    assert actual_df.dtypes == expected_df.dtypes and collect_row_reprs(
        actual_df
    ) == collect_row_reprs(expected_df)
    assert (
        read_table_columns(spark, source_dirs, "value_test") == expected_df.columns
        and is_parquet_scan(actual_df) != is_packed
    )


@pytest.mark.parametrize(
    "second_file",
    [HEADER + "1,x\n", HEADER + "half,x,2\n", HEADER + "nan,x,2\n", "1,x,2\n"],
)
def test_rejects_malformed_records_and_missing_headers(spark, tmp_path, second_file):
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        write_and_parse_csv(spark, tmp_path, second_file)
