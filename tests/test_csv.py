"""Tests for CSV validation and lossless loading.

All records are synthetic, and many are deliberately malformed.
"""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.sources import csv_records
from marketlens.sources.csv_files import audit_csv, read_csv, write_csv
from marketlens.sources.csv_lines import read_records
from marketlens.sources.schemas import (
    AMOUNT,
    DEGREES,
    INTEGER,
    TEXT,
    TIME,
    WAREHOUSE_TABLES,
    schema_of,
)
from tests.samples import EDGE_CASE_STRINGS, BYTE_ORDER_MARK, five_orders
from tests.support import (
    assert_same_rows,
    csv_line,
    final_plan,
    make_df,
    collect_rows,
    settings,
)

SCHEMA = schema_of(first=TEXT, number=INTEGER, amount=AMOUNT, moment=TIME, last=TEXT)
HEADER = ",".join(SCHEMA.fieldNames())
ROWS = [
    *(
        (text, 1, Decimal("-0.50"), datetime(2023, 3, 12, 2, 30), text)
        for text in EDGE_CASE_STRINGS
    ),
    (
        "limits",
        -(2**31),
        Decimal("9999999999.99"),
        datetime(1, 1, 1, 0, 0, 0, 1),
        '",\n' * 8_000,
    ),
    ('"a\0a', 0, None, None, "\0"),
    (None, None, None, None, None),
]


@pytest.fixture(params=["128m", "1009"], ids=["whole", "split"])
def any_block_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def records(spark, *texts):
    rows = [("a.csv", record_no, text) for record_no, text in enumerate(texts)]
    return make_df(
        spark, "file_name string, record_no bigint, record_text string", rows
    )


def write_csv_set(csv_dir, *contents):
    csv_dir.mkdir(exist_ok=True)
    for index, content in enumerate(contents):
        (csv_dir / f"{index}.csv").write_bytes(content.encode())
    return str(csv_dir)


def test_flags_malformed_records(spark):
    valid = [
        ",,,,",
        '"",-007,1.5,"2020-02-29 23:59:59",\\',
        '" a,""b""\n",123456789,0,, ',
    ]
    invalid = [
        ",,,",
        ",,,,,",
        'a"b,,,,',
        '"a"b,,,,',
        ' "a",,,,',
        ',,,,"open',
        ',,,,"a""',
        "",
    ]
    invalid += [
        f",{number},,,"
        for number in ('""', "+1", " 1", "1.0", "1234567890", '"1\n"', "٣")
    ]
    invalid += [
        f",,{amount},," for amount in ("1.", ".5", "1.234", "1e2", '"1,5"', "-")
    ]
    invalid += [
        f",,,{timestamp},"
        for timestamp in (
            *('""', "2020-01-01", "2020-1-1 00:00:00", "2020-01-01T00:00:00"),
            *("2021-02-29 00:00:00", "2020-01-01 24:00:00", "2020-01-01 00:00:60"),
            *("0000-01-01 00:00:00", "2020-01-01 00:00:00.5"),
        )
    ]
    parsed_df = csv_records.parse_by_position(records(spark, *valid, *invalid), SCHEMA)

    is_bad_by_record = dict(
        zip([*valid, *invalid], (flag for (flag,) in collect_rows(parsed_df, "is_bad")))
    )
    assert is_bad_by_record == dict.fromkeys(valid, False) | dict.fromkeys(
        invalid, True
    )


@pytest.mark.parametrize("table", WAREHOUSE_TABLES, ids=lambda table: table.name)
def test_loads_records_for_every_warehouse_table(spark, table):
    rows = collect_rows(make_df(spark, table.schema, five_orders()[table]))
    records_df = records(spark, "header", *map(csv_line, rows))
    loaded_df = csv_records.load_valid_files(
        csv_records.parse_by_position(records_df, table.schema)
    )
    assert_same_rows(loaded_df.drop("file_name"), rows)


@pytest.mark.parametrize(
    ("header", "is_ok"),
    [
        (BYTE_ORDER_MARK + '"last",,x,x,moment,amount,number,first', True),
        ("first,number,amount,moment", False),
        ("First,number,amount,moment,last", False),
        (HEADER + ",first", False),
        (HEADER + ',"open', False),
    ],
)
def test_header_must_contain_each_column_exactly_once(spark, header, is_ok):
    audit_df = csv_records.audit_files(
        csv_records.parse_by_header(records(spark, header), SCHEMA)
    )
    assert collect_rows(audit_df) == [("a.csv", 0, is_ok, 0, None, is_ok)]


@pytest.mark.parametrize("by_header", [False, True])
def test_round_trip_preserves_values(spark, tmp_path, by_header, any_block_size):
    write_csv(make_df(spark, SCHEMA, ROWS), path := str(tmp_path / "set"))
    assert_same_rows(read_csv(spark, path, SCHEMA, by_header), ROWS)


def test_round_trip_preserves_small_decimals_with_ansi_disabled(spark, tmp_path):
    schema = schema_of(lat=DEGREES, lng=DEGREES)
    rows = [(Decimal(0), Decimal("0.0000001"))]
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        write_csv(make_df(spark, schema, rows), path := str(tmp_path / "set"))
        assert_same_rows(read_csv(spark, path, schema), rows)


def test_accepts_alternative_number_and_timestamp_formats(spark, tmp_path):
    schema = schema_of(prefix=INTEGER, lat=DEGREES, amount=AMOUNT, moment=TIME)
    expected = {
        '"01037",-23.54562128115268,1.005,2020-01-02': (1037, "-23.5456213", "1.01", 0),
        "+7,-3.5e-05, .5 ,2020-01-02T03:00": (7, "-0.000035", "0.5", 3),
    }
    path = write_csv_set(tmp_path, "\n".join(["a,b,c,d", *expected]))
    assert_same_rows(
        read_csv(spark, path, schema),
        [
            (prefix, Decimal(lat), Decimal(amount), datetime(2020, 1, 2, hour))
            for prefix, lat, amount, hour in expected.values()
        ],
    )


def test_rejects_values_that_cannot_be_cast_safely(spark, tmp_path):
    invalid = [
        ",1.5,,,",
        ",,1e10,,",
        ",,NaN,,",
        ",,,2020,",
        ",,,now,",
        ",,,2020-01-02 03:00:00+01,",
    ]
    audit_df = audit_csv(
        spark, write_csv_set(tmp_path, "\n".join([HEADER, *invalid])), SCHEMA
    )
    assert collect_rows(audit_df, "data_records", "bad_records") == [
        (len(invalid), len(invalid))
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_bom_and_line_endings_do_not_affect_values(spark, tmp_path, line_end):
    path = write_csv_set(
        tmp_path, BYTE_ORDER_MARK + line_end.join([HEADER, *map(csv_line, ROWS), ""])
    )
    assert_same_rows(read_csv(spark, path, SCHEMA, by_header=True), ROWS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("by_header", [False, True])
def test_large_file_of_single_line_records_is_partitioned_without_shuffle(
    spark, tmp_path, line_end, by_header
):
    rows = [row for row in ROWS if not {"\r", "\n"} & set(csv_line(row))]
    path = write_csv_set(
        tmp_path, BYTE_ORDER_MARK + line_end.join([HEADER, *map(csv_line, rows)])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "211"}):
        loaded_df = read_csv(spark, path, SCHEMA, by_header)
        plan = final_plan(loaded_df)
        assert len(set(collect_rows(loaded_df.select(F.spark_partition_id())))) > 2

    assert "Exchange hash" not in plan and "Arrow" not in plan
    assert_same_rows(loaded_df, rows)


def test_bare_carriage_return_does_not_terminate_record(spark, tmp_path):
    path = write_csv_set(tmp_path, f'{HEADER}\n"a\rb",,,,\n')
    loaded_df = read_csv(spark, path, SCHEMA)
    assert collect_rows(loaded_df, "first") == [("a\rb",)]


def test_reads_files_with_different_column_orders(spark, tmp_path):
    reordered = 'note,last,moment,amount,number,first\n,d,"",,2,c'
    path = write_csv_set(tmp_path, HEADER + "\na,1,,,b", reordered)
    expected = [("a", 1, None, None, "b"), ("c", 2, None, None, "d")]
    assert_same_rows(read_csv(spark, path, SCHEMA, by_header=True), expected)


def test_reads_records_when_partitions_start_inside_quoted_fields(spark, tmp_path):
    texts = [
        HEADER,
        *(csv_line([f'{n}"\n,' * (n % 40), n, None, None, "\n"]) for n in range(100)),
    ]
    path = write_csv_set(tmp_path, "\n".join(texts))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "211"}):
        actual = collect_rows(
            read_records(spark, path).records, "record_no", "record_text"
        )
    assert sorted(actual) == list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_malformed_files_yield_same_records_regardless_of_partition_size(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    fragments = ["a", "é", ",", ',"', '"', '""', "\n", "\n", "\r\n"]
    contents = [
        "\n" * blank_lines + "".join(rng.choices(fragments, k=70))
        for blank_lines in (0, 0, 0, 1, 30)
    ]
    path = write_csv_set(tmp_path, *contents)
    unsplit_records = collect_rows(read_records(spark, path).records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "13"}):
        assert_same_rows(read_records(spark, path).records, unsplit_records)
    reconstructed = "".join(text for *_, text in sorted(unsplit_records))
    assert "".join(reconstructed.split()) == "".join("".join(contents).split())


@pytest.mark.parametrize(
    ("stray", "fault"),
    [('a,,,,5" nail', "out of place"), ('a,,,,"open', "never closed")],
)
def test_unbalanced_quote_invalidates_only_its_own_record(
    spark, tmp_path, stray, fault, any_block_size
):
    path = write_csv_set(
        tmp_path, "\n".join([HEADER, '"two\nlines",,,,', stray, *["b,,,,"] * 500])
    )

    assert collect_rows(audit_csv(spark, path, SCHEMA).drop("file_name")) == [
        (502, True, 1, 2, False)
    ]
    with pytest.raises(Exception, match=f"0.csv, record 2: a quote is {fault}"):
        read_csv(spark, path, SCHEMA).collect()


@pytest.mark.parametrize(
    ("content", "last"),
    [
        (f'{HEADER}\n"a\nb",,,,said "hi" ok\n', None),
        (f'{HEADER}\n"a\nb",,,,"q" \n', None),
        (f'{HEADER}\n"a\nb",,,,end\r\n', "end"),
        (f'\n\r\n{HEADER}\n"a\nb",,,,end', "end"),
    ],
)
@pytest.mark.parametrize("by_header", [False, True])
def test_load_and_audit_agree(spark, tmp_path, content, last, by_header):
    path = write_csv_set(tmp_path, content)
    loaded_df = read_csv(spark, path, SCHEMA, by_header)

    assert collect_rows(audit_csv(spark, path, SCHEMA, by_header), "loadable") == [
        (bool(last),)
    ]
    if last:
        assert collect_rows(loaded_df) == [("a\nb", None, None, None, last)]
    else:
        pytest.raises(Exception, loaded_df.collect).match("a quote is out of place")


def test_reads_multiline_header(spark, tmp_path):
    path = write_csv_set(tmp_path, f'"two\nlines",{HEADER}\nx,a,,,,b')
    assert collect_rows(read_csv(spark, path, SCHEMA, by_header=True)) == [
        ("a", None, None, None, "b")
    ]


@pytest.mark.parametrize(
    "record",
    [
        "a,x,,,",
        "a,2147483648,,,",
        "a,,,2021-02-29 00:00:00,",
        "a,,,",
        "a,,,,,",
        ',,,,"open\nb,,,,',
    ],
)
@pytest.mark.parametrize(
    "sound", ["fine", '"two\nlines"'], ids=["plain", "with_breaks"]
)
def test_read_fails_on_malformed_record(spark, tmp_path, sound, record):
    path = write_csv_set(tmp_path, f"{HEADER}\n{sound},,,,\n{record}\n")
    with pytest.raises(Exception, match="bad CSV data .* record 2"):
        read_csv(spark, path, SCHEMA).select("first").collect()


def test_read_fails_on_missing_column_in_header_only_file(spark, tmp_path):
    with pytest.raises(Exception, match="the header must name .* last"):
        read_csv(
            spark, write_csv_set(tmp_path, "first,number,amount,moment"), SCHEMA, True
        ).collect()


def test_audit_reports_first_malformed_record(spark, tmp_path):
    path = write_csv_set(
        tmp_path, f'{HEADER}\n"a\nb",,,,\n,x,,,\n,y,,,', f"{HEADER}\n,,,,"
    )
    audit_df = audit_csv(spark, path, SCHEMA).drop("file_name")
    assert_same_rows(audit_df, [(3, True, 2, 2, False), (1, True, 0, None, True)])
