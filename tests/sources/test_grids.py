"""Cell-level tests for the readers. All files, including the malformed ones, are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.sources import delimited, xlsx
from spokewise.sources.delimited import read_csv_grid, parse_csv_grid
from spokewise.sources.guessing import infer_column_types, load_with_inferred_layout
from spokewise.sources.loading import Layout, load, extract_typed_rows
from spokewise.sources.tables import InputTables
from spokewise.sources.workbooks import parse_workbook_grid
from spokewise.storage.store import TableStore
from tests.support.compare import assert_rows
from tests.support.frames import make_df, collect_sorted, physical_plan
from tests.support.plain_readers import split_csv
from tests.support.settings import configured
from tests.support.tables import messy
from tests.support.workbooks import (
    CUSTOM_DATE,
    CUSTOM_NUMBER,
    Cell,
    make_inline_cell,
    make_styled_cell,
    make_workbook,
)


def files(spark, *contents):
    content_type = "binary" if isinstance(contents[0], bytes) else "string"
    return make_df(
        spark, list(enumerate(contents)), f"file_id long, content {content_type}"
    )


def convert_cells(spark, cells, data_type, from_1904=False, **options):
    content = make_workbook(
        [["value"], *[[cell] for cell in cells]], from_1904=from_1904
    )
    layout = Layout({"value": data_type}, **options)
    return collect_sorted(
        extract_typed_rows(parse_workbook_grid(files(spark, content)), layout),
        "value",
        "row_number",
    )


def test_integer_cells(spark):
    formula = Cell("", "<f>1+1</f><v>2</v>")
    valid_cells = [3.0, Cell("", "<v>3.1E+9</v>"), "\t+7 ", formula, 2**63 - 1]
    assert convert_cells(spark, valid_cells, "bigint") == [
        3,
        3_100_000_000,
        7,
        2,
        2**63 - 1,
    ]
    assert set(
        convert_cells(spark, [1.5, "3.0", "1 000", True, 1e30, 2**63], "bigint")
    ) == {None}
    assert convert_cells(spark, ["3.0", "1e3", "3.5"], "bigint", numeric_text=True) == [
        3,
        1000,
        None,
    ]


def test_prices_round_to_cents(spark):
    prices = convert_cells(
        spark, [3444.9499999999998, "12.345", 1e15, "NaN"], "decimal(12,2)"
    )
    assert prices == [Decimal("3444.95"), Decimal("12.35"), None, None]


def test_date_cells_in_both_date_systems(spark):
    iso_cell = Cell('t="d"', "<v>2011-01-07T08:00:00</v>")
    cells = [
        make_styled_cell(40550.3333333333),
        40549.99999999,
        iso_cell,
        "2011-01-07",
        59,
        61,
    ]
    assert convert_cells(spark, cells, "timestamp_ntz") == [
        *[datetime(2011, 1, 7, 8), datetime(2011, 1, 7)] * 2,
        datetime(1900, 2, 28),
        datetime(1900, 3, 1),
    ]
    assert convert_cells(spark, [0], "timestamp_ntz", from_1904=True) == [
        datetime(1904, 1, 1)
    ]
    invalid_dates = [60, -1, 1e300, "2011-02-30", "2011-1-7", "40550"]
    assert set(convert_cells(spark, invalid_dates, "timestamp_ntz")) == {None}


def test_text_cells(spark):
    formula = Cell('t="str"', '<f>"a"</f><v>a</v>')
    cells = [make_inline_cell(" Bad ", "Habit\t"), formula, "R&D\xa0", 29, False]
    assert convert_cells(spark, cells, "string") == [
        "Bad Habit",
        "a",
        "R&D\xa0",
        "29",
        "FALSE",
    ]


def test_custom_formats_distinguish_dates_from_numbers(spark):
    content = make_workbook(
        [
            ["a", "b", "c"],
            [make_styled_cell(1, CUSTOM_DATE), make_styled_cell(1, CUSTOM_NUMBER)],
        ]
    )
    inferred_df = infer_column_types(parse_workbook_grid(files(spark, content)))
    assert collect_sorted(inferred_df, "guessed_type", "position") == [
        "date",
        "number",
        "boolean",
    ]


def test_headers_that_collide_after_renaming_are_rejected(spark):
    with pytest.raises(ValueError, match="collide: order_id"):
        extract_typed_rows(
            parse_csv_grid(files(spark, "")),
            Layout({"order.id": "bigint", "order_id": "bigint"}),
        )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10_000), st.binary(min_size=1, max_size=4))
def test_corruption_only_raises_unreadable_workbook_error(offset, noise):
    content = make_workbook([["a", "b"], [1, make_inline_cell("x")]])
    offset %= len(content)
    try:
        xlsx.read_first_sheet(content[:offset] + noise + content[offset + len(noise) :])
    except xlsx.UnreadableWorkbookError as error:
        assert str(error)


def test_out_of_range_row_number_makes_workbook_unreadable(spark):
    grid = parse_workbook_grid(
        files(spark, make_workbook([["a"], [1]], first_row=10**30))
    )
    assert "no such row" in grid.first()["problem"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text(' \t\r\n,"aé\\', min_size=1), min_size=1), min_size=1))
def test_quoted_csv_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records)
    assert (
        collect_sorted(
            parse_csv_grid(files(spark, buffer.getvalue())), "cells", "row_number"
        )
        == records
    )


def test_csv_file_is_split_into_records_only_once(spark, data_dirs):
    exports_df = InputTables(spark, data_dirs["messy"]).read("csv_exports")
    typed_df = extract_typed_rows(
        parse_csv_grid(exports_df), Layout({"order_id": "bigint", "model": "string"})
    )
    assert physical_plan(typed_df).count("regexp_extract_all(content") == 1


def test_long_field_is_not_truncated(spark):
    grid = parse_csv_grid(files(spark, 'a\n"' + 'x"",\n' * 100_000 + '"\n'))
    assert collect_sorted(grid, "cells", "row_number")[1] == ['x",\n' * 100_000]


def test_malformed_quoting_does_not_affect_other_files(spark):
    grid = parse_csv_grid(
        files(spark, 'a,b\n"never closed,1\n2,3\n', 'a,b\n26" wheel,1\n')
    )
    typed_df = extract_typed_rows(grid, Layout({"a": "string", "b": "bigint"}))
    assert_rows(typed_df.filter("file_id = 1"), [(1, 2, '26" wheel', 1)])


def test_large_files_allow_split_boundaries_inside_fields(spark, tmp_path, any_size):
    contents = {name: content for _, name, content in messy()["csv_exports"] if content}
    contents["a + b.csv"] = "n,note\n" + "".join(
        f'{n},"a\n""b""\n\nc"\n' for n in range(40)
    )
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        grid = sorted(
            read_csv_grid(spark, str(tmp_path), whole_file_bytes=70).collect()
        )
    for name, content in contents.items():
        actual, expected = [row for row in grid if row["file_name"] == name], split_csv(
            content
        )
        assert [(row["is_header"], row["header"], row["cells"]) for row in actual] == [
            (index == 0, expected[0], record) for index, record in enumerate(expected)
        ]


def test_whole_file_and_split_reads_match_on_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", " ", "é"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 80))) for _ in range(300)]
    texts += ["\ufeff" + text for text in texts[:20]]
    for bad_rows in ([10], [10, 90], range(0, 100, 3)):
        for bad_field in ('26" wheel', '"open'):
            texts.append(
                "".join(
                    f"{n},{bad_field if n in bad_rows else 'x'}\n" for n in range(100)
                )
            )
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    whole_file_rows = (
        read_csv_grid(spark, str(tmp_path)).orderBy("file_id", "row_number").collect()
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "40",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with configured(spark, small_split_conf):
        split_df = read_csv_grid(spark, str(tmp_path), whole_file_bytes=0)
        assert split_df.orderBy("file_id", "row_number").collect() == whole_file_rows
    record_counts = Counter(row["file_name"] for row in whole_file_rows)
    assert [record_counts[f"{index}.csv"] for index in (320, 322, 324)] == [100] * 3


def test_oversized_record_is_reported_and_other_records_are_loaded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", 20)
    (tmp_path / "a.csv").write_text('a\n1\n"' + "x\n" * 20 + '"\n2\n')
    with TableStore(spark).change() as txn:
        grid = read_csv_grid(spark, str(tmp_path), whole_file_bytes=20)
        loaded = load(txn, "table", grid, Layout({"a": "bigint"}))
    assert_rows(loaded.rows.select("row_number", "a"), [(2, 1), (4, 2)])
    assert (
        loaded.skipped_files.first()["skip_reason"]
        == "unreadable: record 3 is too long"
    )


def test_every_file_in_directory_is_loaded_or_reported_as_skipped(spark, tmp_path):
    (tmp_path / "more files").mkdir()
    for name in (
        "a é.csv",
        "B.CSV",
        "_c.csv",
        "more files/.d 1.csv",
        "more files/e 1.csv",
    ):
        (tmp_path / name).write_text("" if "e 1" in name else "a\n1\n")
    with TableStore(spark).change() as txn:
        loaded = load(
            txn, "t", read_csv_grid(spark, str(tmp_path)), Layout({"a": "bigint"})
        )
    assert_rows(loaded.rows.select("file_name"), [("a é.csv",), ("B.CSV",)])
    hidden_reason = "unreadable: its name starts with _ or a dot"
    expected = [
        ("_c.csv", hidden_reason),
        (".d 1.csv", hidden_reason),
        ("e 1.csv", "empty file"),
    ]
    assert_rows(loaded.skipped_files.select("file_name", "skip_reason"), expected)


def test_schema_inference_normalizes_names_and_reports_failed_casts(spark):
    first_csv = ",Order.Id,note,note,file_id\n" + "1,7,2011/1/7,true,1.5\n" * 30
    second_csv = "order_id\nseven,surplus\n"
    with TableStore(spark).change() as txn:
        loaded = load_with_inferred_layout(
            txn, "table", parse_csv_grid(files(spark, first_csv, second_csv))
        )
    assert dict(loaded.rows.dtypes[2:]) == {
        "column__1": "bigint",
        "order_id": "bigint",
        "column__2": "string",
        "note": "timestamp_ntz",
        "note__4": "boolean",
        "file_id__5": "double",
    }
    assert loaded.rows.count() == 31
    assert_rows(loaded.unconverted_cells, [(1, 2, "order_id", "seven")])
