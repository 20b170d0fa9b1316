"""Small input tables for tests. All names, orders and corrupt files are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokewise.sources.tables import SCHEMAS
from tests.support.workbooks import (
    BIKE_HEADER,
    BLANK_CELL,
    ERROR_CELL,
    ORDER_HEADER,
    SHOP_HEADER,
    make_inline_cell,
    make_styled_cell,
    make_workbook,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
CSV_HEADER = "order_date,order_id,order_line,quantity,price,model,bikeshop_name"

CLEAN_TABLES = {
    "bikes": [
        (1, "Supersix Evo Black Inc.", "Road - Race - Carbon", 12000),
        (2, "Supersix Evo Hi-Mod Utegra", "Road - Race - Carbon", 6000),
        (3, "CAAD Disc Ultegra", "Road - Race - Aluminum", 3000),
        (4, "Syapse Carbon Tiagra", "Road - Endurance Road - Carbon", 2000),
        (5, "Beast of the East 1", "Mountain - Trail - Aluminum", 2500),
        (6, "Bad Habit 2", "Mountain - Trail - Aluminum", 2500),
        (7, "Fat CAAD1", "Mountain - Snow - Aluminum", 5000),
        (8, "Scalpel 29 Carbon Team", "Mountain - Over Mountain - Carbon", 7000),
    ],
    "bikeshops": [
        (1, "Alder Cycles", "Alder, TX"),
        (2, "Inlet Bikes", "Inlet, NY"),
        (3, "Tarn Wheels", "Tarn, FL"),
        (4, "Pine Pedals", "Pine, PA"),
    ],
    "orderlines": [
        (1, 1, 1, datetime(2011, 1, 7), 1, 1, 1),
        (2, 1, 2, datetime(2011, 1, 7), 1, 5, 2),
        (3, 2, 1, datetime(2011, 3, 15), 2, 8, 1),
        (4, 3, 1, datetime(2012, 1, 20), 3, 7, 2),
        (5, 3, 2, datetime(2012, 1, 20), 3, 4, 1),
        (6, 4, 1, datetime(2012, 2, 29), 2, 2, 1),
        (7, 5, 1, datetime(2013, 12, 31), 4, 3, 2),
        (8, 5, 2, datetime(2013, 12, 31, 23, 59, 59), 4, 6, 2),
    ],
}


def write_table(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file using the given input table's schema."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **rows: Sequence[Sequence]) -> str:
    """Write all input tables to a folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def messy() -> dict[str, list[tuple]]:
    """Return tables with nulls, duplicate rows and keys, ties, edge-case strings and key skew."""
    return {
        "orderlines": _messy_orderlines(),
        "bikes": _messy_bikes(),
        "bikeshops": _messy_shops(),
        "bike_updates": _messy_updates(),
        "model_fixes": _messy_fixes(),
        "workbooks": _messy_workbooks(),
        "csv_exports": _messy_exports(),
    }


def _messy_bikes() -> list[tuple]:
    return [
        *CLEAN_TABLES["bikes"],
        CLEAN_TABLES["bikes"][0],
        (2, "Supersix Evo Hi-Mod Utegra", "Road - Race - Carbon", Decimal("6100.55")),
        (None, "Nameless Dura Ace", "Urban - Cargo - Steel", 900),
        (None, None, None, None),
        (9, "Beast Mode", "", 0),
        (10, "", "Road", 10000),
        (11, " Trail  Shredder\t\xa0", "Mountain -  - Carbon - Extra", Decimal("0.01")),
        (
            12,
            "\U0001f6b2 Steel Brazed Steel Brazed",
            "Road - Race - Steel (Brazed)",
            5000,
        ),
        (
            13,
            "Climber+ (X) hi_mod",
            "mountain - trail - Steel (",
            Decimal("9999999999.99"),
        ),
        (
            14,
            "Climbers Climbed Carbn " + "very " * 400 + "long",
            "Road-Race-Carbon",
            None,
        ),
        (15, "29er Carbon Hundred", "Youth - Trail - ", 2500),
        (16, "Never Ordered", "Workshop - Frameset - Titanium", 700),
        *[
            (20 + n, f"Roadster {n}", "Road - Race - Carbon", 5900 + 25 * n)
            for n in range(9)
        ],
    ]


def _messy_shops() -> list[tuple]:
    return [
        *CLEAN_TABLES["bikeshops"],
        CLEAN_TABLES["bikeshops"][1],
        (3, "Tarn Wheels II", "Tarn,FL"),
        (None, "Walk-in", None),
        (None, None, "Nowhere"),
        (5, "Other", "Alder, TX, USA"),
        (6, "NA", "alder, tx"),
        (7, "", ""),
        (8, ' Große "Räder", Ltd ', "Inlet, NY"),
        (9, "\U0001f6b2 Shop", "Inlet, NY"),
        (10, "Ａ Shop", "Inlet, NY"),
        (11, "Alder Cycles", "Pine, PA"),
        *[(20 + n, f"Kiosk {n}", "Inlet, NY") for n in range(12)],
    ]


def _messy_orderlines() -> list[tuple]:
    rng = random.Random(7)
    lines = []
    for row_id in rng.sample(range(1, 5000), 400):
        order_date = datetime(2011, 1, 1) + timedelta(hours=rng.randrange(5 * 8760))
        inject_bad_values = order_date.year == 2014
        line = [
            rng.choice([3_000_000_001, *[3_000_000_000 + rng.randrange(120)] * 2]),
            rng.randrange(1, 6),
            order_date,
            rng.choice([1, rng.randrange(1, 14), rng.randrange(1, 14)]),
            rng.choice([5, rng.choice([*range(1, 13), 15]), rng.randrange(20, 29)]),
            rng.choice([1, 1, 2, 3, 0, -1, 12]),
        ]
        if inject_bad_values:
            line[4] = rng.choice([line[4], line[4], 14, 99])
            line = [None if rng.random() < 0.1 else value for value in line]
        lines.append((row_id, *line))
    ties = [
        (6000 + n, 7 + n, 1, datetime(2013, 5, 1), 20 + n, 3, 1 + n // 10)
        for n in range(12)
    ]
    offsetting_lines = [
        (7000 + n, 90, n, datetime(2012, 6, n), 50, 13, 3 - 2 * n) for n in (1, 2)
    ]
    return lines + ties + offsetting_lines


def _messy_updates() -> list[tuple]:
    may = datetime(2018, 5, 1)
    june = datetime(2018, 6, 1)
    return [
        (1, june, 1, "Newest", "Road - Gravel - Steel", 100),
        (2, may, 1, "Late arrival", "Road - Gravel - Steel", 200),
        (3, may, 5, "Same time", "Mountain - Trail - Steel", 300),
        (4, may, 5, "Same time", "Mountain - Trail - Steel", 400),
        (5, None, 2, None, None, None),
        (6, None, 99, "Undated", "Youth - Starter - Steel", 50),
        (7, may, 99, "Listed late", "Youth - Starter - Steel", 60),
        (8, june, None, "No id", "Road - Race - Carbon", 70),
    ]


def _messy_fixes() -> list[tuple]:
    rules = [
        ("Syapse Carbon Tiagra", None),
        ("Syapse Carbon Tiagra", "Synapse Carbon Tiagra"),
        ("Syapse Carbon Tiagra", "Overruled"),
        ("Synapse Carbon Tiagra", "Synapse Mk2"),
        (None, "Orphan"),
        ("Fat CAAD1", "Fat CAAD1"),
        ("Into a rest", "Fat CAAD1"),
        ("Ping", "Pong"),
        ("Pong", "Ping"),
        ("Into a cycle", "Ping"),
        *[(f"Roadster {n}", f"Roadster {n + 1}") for n in range(5)],
    ]
    return [(fix_id, *rule) for fix_id, rule in enumerate(rules, start=1)]


def _messy_workbooks() -> list[tuple]:
    orderlines_xlsx = make_workbook(
        [
            [],
            [BLANK_CELL, ERROR_CELL],
            [*ORDER_HEADER, "checked"],
            [1, 3_100_000_001, 1, make_styled_cell(40550), 1, 1, 2, True],
            [2, " 7", "-2", "2011-02-03", ERROR_CELL, "tbd", 1, None, "stray"],
            [None, ERROR_CELL, " \t"],
            [3, None, None, "to follow", 2, 2, 1.5],
        ]
    )
    swapped_column_rows = [
        [*ORDER_HEADER[:5], "quantity", "product.id"],
        [9, 8, 1, make_styled_cell(39088.75), 1, 3, 2],
    ]
    bike_rows = [
        BIKE_HEADER,
        [1, make_inline_cell(" Bad ", "Habit "), "Road - Race", 999.994],
        [1, "", "A", "5.5"],
        [None, "No id", ERROR_CELL, "on request"],
    ]
    files = [
        ("orderlines", orderlines_xlsx),
        ("orderlines", orderlines_xlsx),
        ("orderlines", make_workbook(swapped_column_rows, from_1904=True)),
        ("orderlines", make_workbook([ORDER_HEADER])),
        ("orderlines", make_workbook([ORDER_HEADER[:-1], [1, 2, 3]])),
        ("orderlines", make_workbook([])),
        ("orderlines", orderlines_xlsx[:300]),
        ("orderlines", b"not a workbook"),
        ("bikes", make_workbook(bike_rows)),
        ("bikeshops", make_workbook([SHOP_HEADER, [1, "Alder Cycles", "Alder, TX"]])),
    ]
    return [
        (n, folder, f"{folder}_{n}.xlsx", content)
        for n, (folder, content) in enumerate(files)
    ]


def _messy_exports() -> list[tuple]:
    valid_csv = f"{CSV_HEADER}\n2011-01-07,1,1,2,10.505,Bad Habit,Große Räder\n"
    files = [
        valid_csv,
        valid_csv,
        "\N{BYTE ORDER MARK}"
        '"",bikeshop_name,model,price,quantity,order_line,order_id,order_date\r\n\r\n'
        '1," Quoted, ""twice""\r\n\r\nover ", \tPadded ,on request,two,+2,-3,2011/2/3\r\n'
        '2,"NA",NA,"",1.0,,9223372036854775808,20110230,surplus\r\n'
        "3,Short\r\n"
        ",,,,,,,\r\n"
        "4,No line break,,1e3,1,1,1,2011-01-07 10:00:00",
        "",
        CSV_HEADER,
        "order_date,order_id\n2011-01-07,1\n",
    ]
    return [(n, f"lines_{n}.csv", content) for n, content in enumerate(files)]
