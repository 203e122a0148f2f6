"""Tests for CSV I/O, raw line parsing and input tables. All data is synthetic, much of it deliberately malformed."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from tallyloom.functions.csv_text import split_fields
from tallyloom.sources.column_groups import (
    read_group_headers,
    parse_group_fields,
    collect_series_layout,
)
from tallyloom.sources.csv_files import QUOTED_LINE_BREAKS_SETTING, read_csv, write_csv
from tallyloom.sources.raw_lines import infer_types, parse_lines
from tallyloom.sources.tables import InputError, read_table
from tests.support import create_df, collect_sorted_rows

TEXTS = [
    " pad ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
]
TEXTS += ["#x", "運送 ü", "NA", "null", "long" * 5000, None]
NUMBERS = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 365243.0, None]
LINE_SCHEMA = {"id": "bigint", "name": "string", "n": "int", "x": "double"}


def create_lines_df(spark, lines):
    return create_df(spark, "line_id bigint, raw_line string", list(enumerate(lines)))


def test_round_trip_preserves_values_exactly(spark, tmp_path):
    rows = [(text, x, text) for text in TEXTS for x in NUMBERS]
    df = create_df(spark, "first string, x double, last string", rows)
    write_csv(df, str(tmp_path / "table"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "table"), df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "rows", [[(1, "a\rb"), (2, "c")], [(1, ' "a", \\ '), (None, " "), (None, None)], []]
)
def test_round_trip_handles_bare_carriage_return_single_line_values_and_empty_table(
    spark, tmp_path, rows
):
    df = create_df(spark, "id int, text string", rows)
    write_csv(df, str(tmp_path / "table"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "table"), df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("split_bytes", [7, 1 << 20])
def test_reads_mixed_line_endings_and_blank_lines_at_any_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    (tmp_path / "mixed.csv").write_bytes(b"a,b\n1,x\r\n\n   \n2,y\r3,z")
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "mixed.csv"), "a int, b string")
    ) == [(1, "x"), (2, "y"), (3, "z")]


def test_quoted_line_breaks_in_external_file_require_opt_in(spark, tmp_path, configure):
    path = tmp_path / "notes.csv"
    schema = "a int, b string"
    path.write_text('a,b\n1,"x\ny"\n')
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(path), schema).collect()
    assert collect_sorted_rows(
        read_csv(spark, str(path), schema, quoted_line_breaks=True)
    ) == [(1, "x\ny")]
    configure(QUOTED_LINE_BREAKS_SETTING, True)
    assert collect_sorted_rows(read_csv(spark, str(path), schema)) == [(1, "x\ny")]


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "big.csv").write_text(
        "id,text\n" + "".join(f'{i},"a,""b"""\n' for i in range(500))
    )
    df = read_csv(spark, str(tmp_path / "big.csv"))
    assert (
        df.dtypes == [("id", "int"), ("text", "string")]
        and df.rdd.getNumPartitions() > 4
    )
    assert collect_sorted_rows(df) == [(i, 'a,"b"') for i in range(500)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=2, max_size=5),
        min_size=30,
        max_size=40,
    )
)
def test_split_fields_parses_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed_df = create_lines_df(spark, buffer.getvalue().splitlines()).selectExpr(
        "line_id", split_fields("raw_line")
    )
    assert [fields for _, fields in collect_sorted_rows(parsed_df)] == records


def test_parse_lines_assigns_first_matching_status(spark):
    null_fields = (None,) * 4
    expected = {
        '+1," a,""b"" ",-2147483648,1.5E+3': ("ok", 1, ' a,"b" ', -2147483648, 1500.0),
        '"2",NA,null,NaN': ("ok", 2, None, None, None),
        '3,"' + 'x,""' * 50_000 + '",,': ("ok", 3, 'x,"' * 50_000, None, None),
        "4,\\,007,": ("ok", 4, "\\", 7, None),
        **dict.fromkeys(
            ["5,a,1", "5,a,1,2,", '5,"a,1,2', '5,a,1,"2', " "],
            ("bad_field_count", *null_fields),
        ),
        **dict.fromkeys(
            [
                "6,a,2147483648,",
                "6,a,1.0,",
                "6,a, 1,",
                "6,a,,1e999",
                "6,a,,inf",
                "6,a,,1d",
                ",a,two,",
                "idle,a,1,2",
            ],
            ("bad_number", *null_fields),
        ),
        "NA,a,1,2": ("missing_id", *null_fields),
    }
    lines_df = create_lines_df(spark, ["id,name,n,x", "", '"id",name', *expected])
    parsed_rows = parse_lines(lines_df, LINE_SCHEMA).drop("line_id").collect()
    assert {row.raw_line: tuple(row)[1:] for row in parsed_rows} == expected


def test_infers_types_from_all_well_formed_lines(spark):
    lines = [
        "id,big,word,gap",
        "1,1,2,",
        "2,9223372036854775808,x,NA",
        "id,b,c,d",
        "3,short",
        '4,5,6,"open',
    ]
    assert collect_sorted_rows(infer_types(create_lines_df(spark, lines), "id", 4)) == [
        (0, "id", "bigint", 0, 2, 0, 0),
        (1, "big", "double", 0, 1, 1, 0),
        (2, "word", "string", 0, 1, 0, 1),
        (3, "gap", "double", 2, 0, 0, 0),
    ]


def test_resolves_csv_columns_regardless_of_order_and_case(spark, tmp_path):
    (tmp_path / "risk_template.csv").write_text(
        "TARGET,Extra,SK_ID_CURR\r\nNaN,7,1\r\n1,8,2\r\n"
    )
    df = read_table(spark, str(tmp_path), "risk_template")
    assert df.dtypes == [
        ("target", "double"),
        ("Extra", "int"),
        ("sk_id_curr", "bigint"),
    ]
    assert collect_sorted_rows(df) == [(None, 7, 1), (1.0, 8, 2)]


def test_wide_table_ids_are_read_as_strings(spark, tmp_path):
    (tmp_path / "value_test.csv").write_text(
        "ID,731054e27,b\n000123456,1,\n12345e678,NaN,0.5\n"
    )
    df = read_table(spark, str(tmp_path), "value_test")
    assert df.columns == ["id", "731054e27", "b"]
    assert collect_sorted_rows(df) == [
        ("000123456", 1.0, None),
        ("12345e678", None, 0.5),
    ]


def test_reads_from_first_directory_containing_table(spark, tmp_path):
    for name in ("cleaned", "raw"):
        template_df = spark.sql(f"SELECT {len(name)} AS SK_ID_CURR, 1 AS target")
        template_df.write.parquet(f"{tmp_path}/{name}/risk_template.parquet")
    df = read_table(
        spark,
        [f"{tmp_path}/{name}" for name in ("absent", "cleaned", "raw")],
        "risk_template",
    )
    assert df.dtypes == [
        ("sk_id_curr", "bigint"),
        ("target", "double"),
    ] and collect_sorted_rows(df) == [(7, 1.0)]


def test_missing_tables_and_columns_fail_eagerly_and_malformed_numbers_fail_lazily(
    spark, tmp_path
):
    with pytest.raises(InputError, match="bureau is missing"):
        read_table(spark, str(tmp_path), "bureau")
    (tmp_path / "pos_cash_balance.csv").write_text(
        "sk_id_curr,sk_id_prev,months_balance,sk_dpd\n"
    )
    with pytest.raises(InputError, match="lacks the columns sk_dpd_def"):
        read_table(spark, str(tmp_path), "pos_cash_balance")
    (tmp_path / "risk_template.csv").write_text("sk_id_curr,target\n1,half\n")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "risk_template").collect()


def test_column_groups_are_parsed_from_headers_and_validated(spark, tmp_path):
    (tmp_path / "pattern.csv").write_text(
        ",7.31E+32,007,Unnamed: 0,1e5,value_count\n0,1,2,3,4,5\n"
    )
    primary_df = create_df(
        spark,
        "group_no bigint, origin string, header_line string",
        [(0, "primary", "c,b,a")],
    )
    fields_df = parse_group_fields(
        primary_df.union(
            read_group_headers(spark, [str(tmp_path / "pattern.csv")], first_no=1)
        )
    )
    columns = ["v_a", "v_b", "v_c", "v_731054e27", "v_007", "v_1e5"]
    layout = collect_series_layout(fields_df, columns)
    assert (
        layout.groups == {0: ["v_c", "v_b", "v_a"], 1: columns[3:]}
        and layout.primary == 0
    )
    with pytest.raises(InputError, match="lacks: v_1e5"):
        collect_series_layout(fields_df, columns[:-1])
    with pytest.raises(InputError, match="one primary"):
        collect_series_layout(fields_df.where("group_no = 1"), columns)
