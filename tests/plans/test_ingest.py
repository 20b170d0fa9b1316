"""Test file ingestion jobs against pure-Python reference readers and on malformed files."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from spokewise import cli
from spokewise.plans import ingest, wide_sql
from spokewise.storage.store import TableStore
from tests.support import plain_readers as plain
from tests.support.compare import assert_matches_sql, assert_rows, rows
from tests.support.tables import messy, write_tables
from tests.support.workbooks import ORDER_HEADER, make_workbook

ORDER_CONVERTERS = {
    "order.id": plain.integer,
    "order.line": plain.integer,
    "order.date": plain.moment,
    "customer.id": plain.integer,
    "product.id": plain.integer,
    "quantity": plain.integer,
}
BIKE_CONVERTERS = {
    "bike.id": plain.integer,
    "model": plain.text,
    "description": plain.text,
    "price": plain.money,
}
SHOP_CONVERTERS = {
    "bikeshop.id": plain.integer,
    "bikeshop.name": plain.text,
    "location": plain.text,
}


def parse_date(text):
    for pattern in (
        r"(\d{4})-(\d\d?)-(\d\d?)",
        r"(\d{4})/(\d\d?)/(\d\d?)",
        r"(\d{4})(\d\d)(\d\d)",
    ):
        if match := re.fullmatch(pattern, text or ""):
            try:
                return date(*map(int, match.groups()))
            except ValueError:
                return None
    return None


@pytest.fixture(scope="module")
def file_folder(tmp_path_factory):
    """Write the messy workbooks and CSV exports to a temporary directory and return its path."""
    root = tmp_path_factory.mktemp("files")
    tables = messy()
    for _, subdir, name, content in tables["workbooks"]:
        (root / subdir).mkdir(exist_ok=True)
        (root / subdir / name).write_bytes(content)
    for _, name, content in tables["csv_exports"]:
        (root / name).write_bytes(content.encode())
    return str(root)


def test_ingests_order_line_workbooks(spark, data_dir):
    expected = plain.read_sheet_records(data_dir, "orderlines", ORDER_CONVERTERS)
    assert_rows(ingest.ingest_workbooks(spark, data_dir), expected)


def test_ingests_shop_workbooks(spark, data_dir):
    records = plain.read_sheet_records(data_dir, "bikeshops", SHOP_CONVERTERS)
    assert_rows(
        ingest.workbook_shops(spark, data_dir), [(r[0], *r[3:]) for r in records]
    )


def write_typed_tables(data_dir, output_dir):
    return write_tables(
        output_dir,
        orderlines=[
            r[2:]
            for r in plain.read_sheet_records(data_dir, "orderlines", ORDER_CONVERTERS)
        ],
        bikes=[
            r[3:] for r in plain.read_sheet_records(data_dir, "bikes", BIKE_CONVERTERS)
        ],
        bikeshops=[
            r[3:]
            for r in plain.read_sheet_records(data_dir, "bikeshops", SHOP_CONVERTERS)
        ],
    )


def test_wide_table_from_workbooks(spark, data_dir, tmp_path):
    wide = ingest.workbooks_to_wide_table(spark, data_dir)
    assert_matches_sql(
        wide, wide_sql.WRANGLE_ORDERLINES, write_typed_tables(data_dir, tmp_path)
    )


def test_cli_ingests_named_workbooks_from_single_directory(spark, tmp_path, capsys):
    sheets = {
        "orderlines.xlsx": [ORDER_HEADER, [1, 1, 1, "2011-01-07", 5, 9, 3]],
        "Bikes.XLSX": [
            list(BIKE_CONVERTERS),
            [9, "Jekyll", "Mountain - Trail - Carbon", 100],
        ],
        "bikeshops.xlsx": [list(SHOP_CONVERTERS), [5, "Alder Cycles", "Ithaca, NY"]],
    }
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    with pytest.raises(FileNotFoundError, match="orderlines.xlsx"):
        ingest.workbooks_to_wide_table(spark, input_dir, from_files=True)
    for name, cells in sheets.items():
        (tmp_path / name).write_bytes(make_workbook(cells))
    cli.main(
        [
            "workbooks_to_wide_table",
            input_dir,
            "--from-files",
            "--output-dir",
            output_dir,
        ]
    )
    capsys.readouterr()
    cli.main(["rebuild_report", output_dir, "--report", "top_customers"])
    assert re.search(r"Alder Cycles.*\$300", capsys.readouterr().out)


def test_infers_workbook_column_types(spark, data_dir, tmp_path):
    expected, files = [], plain.read_sheets(data_dir)
    for file_id, _, sheet in files:
        for position in set(sheet.header).union(*sheet.rows.values()) if sheet else []:
            types = [
                type(row[position]) for row in sheet.rows.values() if position in row
            ]
            type_names = {str: "text", Decimal: "number", datetime: "date"}
            inferred = next(
                (name for cls, name in type_names.items() if cls in types), "boolean"
            )
            name = sheet.header.get(position, f"...{position}")
            expected.append(
                (file_id, position, name, name.replace(".", "_"), inferred, len(types))
            )
    assert_rows(ingest.workbook_column_types(spark, data_dir, str(tmp_path)), expected)

    unreadable = (
        TableStore(spark, str(tmp_path)).read("unreadable_files").select("file_id")
    )
    assert_rows(
        unreadable, [(file_id,) for file_id, _, sheet in files if sheet is None]
    )


def test_ingests_csv_exports(spark, data_dir):
    expected = [
        (
            record["file_id"],
            record["order_date"],
            *[
                plain.integer(record[name])
                for name in ("order_id", "order_line", "quantity")
            ],
            None if plain.number(record["price"]) is None else float(record["price"]),
            record["model"],
            record["bikeshop_name"],
        )
        for record in plain.read_csv_records(data_dir)
    ]
    assert_rows(ingest.ingest_csv(spark, data_dir), expected)


def test_purchase_statements(spark, data_dir):
    expected = []
    for record in plain.read_csv_records(data_dir):
        shop_name = record["bikeshop_name"]
        line_key = plain.integer(record["order_id"]), plain.integer(
            record["order_line"]
        )
        line_label = ".".join("NA" if part is None else str(part) for part in line_key)
        statement = (
            f"Order Line: {line_label} sent to Customer: {(shop_name or 'NA').upper()}"
        )
        expected.append((shop_name, *line_key, statement))
    assert_rows(ingest.purchase_statements(spark, data_dir), expected)


def test_parses_csv_export_dates(spark, data_dir):
    records = plain.read_csv_records(data_dir)
    expected = []
    for text, count in Counter(record["order_date"] for record in records).items():
        day = parse_date(text)
        date_parts = (
            (day.year, f"{day:%b}", day.replace(day=1)) if day else (None, None, None)
        )
        expected.append((text, count, day, *date_parts))
    assert_rows(ingest.parse_order_dates(spark, data_dir), expected)

    expected_line_dates = [
        (
            plain.integer(r["order_id"]),
            plain.integer(r["order_line"]),
            parse_date(r["order_date"]),
        )
        for r in records
    ]
    assert_rows(ingest.exported_line_dates(spark, data_dir), expected_line_dates)


def test_reports_invalid_workbooks_and_cells(spark, data_dirs, tmp_path):
    ingest.ingest_workbooks(spark, data_dirs["messy"], str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    skipped = dict(
        rows(store.read("orderlines_skipped_files").select("file_id", "skip_reason"))
    )
    assert skipped.pop(4) == "missing columns: quantity"
    assert skipped.pop(5) == "empty file"
    assert {n: reason.split(":")[0] for n, reason in skipped.items()} == dict.fromkeys(
        (6, 7), "unreadable"
    )
    cells = store.read("orderlines_unconverted_cells").filter("file_id = 0")
    assert_rows(
        cells.select("row_number", "cell_header", "cell_text"),
        [
            (5, "product.id", "tbd"),
            (7, "order.date", "to follow"),
            (7, "quantity", "1.5"),
        ],
    )


def test_reports_invalid_csv_exports_and_fields(spark, data_dirs, tmp_path):
    ingest.ingest_csv(spark, data_dirs["messy"], str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert_rows(
        store.read("exported_lines_skipped_files").select("file_name", "skip_reason"),
        [
            ("lines_3.csv", "empty file"),
            (
                "lines_5.csv",
                "missing columns: order_line, quantity, price, model, bikeshop_name",
            ),
        ],
    )
    cells = store.read("exported_lines_unconverted_cells").select("cell_text")
    assert_rows(
        cells, [("on request",), ("two",), ("1.0",), ("9223372036854775808",), ("1e3",)]
    )


@pytest.mark.parametrize("plan", [ingest.workbooks_to_wide_table, ingest.ingest_csv])
def test_directory_input_matches_table_input(spark, data_dirs, file_folder, plan):
    from_tables = plan(spark, data_dirs["messy"]).drop("file_id")
    assert_rows(
        plan(spark, file_folder, from_files=True).drop("file_id"), rows(from_tables)
    )


def test_inferred_schema_matches_declared_schema(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.01"]
    profile = ingest.ingest_guessed_schema(spark, data_dir, str(tmp_path)).collect()
    types = {
        (row["table_name"], row["column_name"]): row["data_type"] for row in profile
    }
    assert types["xlsx_orderlines", "column__1"] == "bigint"
    assert types["xlsx_orderlines", "checked"] == "boolean"
    assert types["xlsx_bikes", "price"] == types["csv", "price"] == "double"
    assert types["xlsx_bikeshops", "bikeshop_name"] == "string"
    assert types["csv", "order_date"] == "timestamp_ntz"
    delivery_types = {
        dtype for (table, _), dtype in types.items() if table == "xlsx_deliveries"
    }
    assert {"bigint", "string", "timestamp_ntz"} <= delivery_types

    expected = plain.read_sheet_records(data_dir, "orderlines", ORDER_CONVERTERS)
    columns = [header.replace(".", "_") for header in ORDER_CONVERTERS]
    actual = TableStore(spark, str(tmp_path)).read("xlsx_orderlines")
    assert set(expected) <= set(
        rows(actual.select("file_id", "row_number", "column__1", *columns))
    )
