"""Tests for hand-calculated results on eight order lines, and for their physical plans."""

import re

import pytest

from spokewise import cli
from spokewise.plans import catalogue, customers, line_values, periods, revenue, wide
from spokewise.plans.product_names import (
    ORIGINAL_RULES,
    CORRECTED_RULES,
    KEYWORDS,
    BaseRule,
    NameRules,
    extract_name_features,
)
from tests.support.compare import assert_rows
from tests.support.frames import make_df, collect_sorted, physical_plan
from tests.support.tables import write_tables


@pytest.fixture
def run(spark, data_dirs):
    return lambda plan, **options: plan(spark, data_dirs["tidy"], **options)


def test_revenue(run):
    assert_rows(run(revenue.total_revenue), [(8, 0, 53000, 6625, 53000, 6625)])
    assert run(revenue.category_sales_report).collect() == [
        ("Mountain", 27000, "$27,000"),
        ("Road", 26000, "$26,000"),
    ]


def test_barcode_sized_quantity_does_not_overflow(spark, tmp_path):
    lines = [(row_id, 1, row_id, None, 1, 1, 9 * 10**12) for row_id in range(20)]
    input_dir = write_tables(
        tmp_path, orderlines=lines, bikes=[(1, "Gold", "Road", 10**5)]
    )
    assert_rows(
        revenue.revenue_by_category(spark, input_dir), [("Road", 1.8e19, 1.8e19, 1)]
    )
    assert_rows(periods.sales_by_year(spark, input_dir), [(None, 1.8e19)])


def test_catalogue_filter_bounds_are_exclusive(run):
    assert collect_sorted(run(catalogue.filter_range), "price", "position") == [
        7000,
        6000,
    ]
    assert collect_sorted(run(catalogue.filter_above_mean), "price", "price") == [
        6000,
        7000,
        12000,
    ]
    assert collect_sorted(run(catalogue.filter_pattern), "price", "price") == [12000]
    assert collect_sorted(run(catalogue.slice_rows), "bike_id", "position") == [
        7,
        3,
        5,
        6,
        4,
    ]


def test_ntile_bins_and_quantile_bands(run):
    bins = collect_sorted(run(line_values.ntile_bins), "total_price_binned", "row_id")
    bands = collect_sorted(run(line_values.quantile_bands), "band", "row_id")
    assert bins == [3, 1, 2, 3, 1, 2, 2, 1]
    assert "".join(band[0] for band in bands) == "HLMHLMML"


def test_yearly_sales_metrics(run):
    changes_df = run(periods.yearly_sales_change)
    assert collect_sorted(changes_df, "pct_diff_1_chr", "year") == [
        "0%",
        "-25%",
        "-39%",
    ]
    cumulative_df = run(periods.yearly_running_sales)
    assert collect_sorted(cumulative_df, "cumulative_sales", "year") == [
        24000,
        42000,
        53000,
    ]
    assert collect_sorted(
        run(periods.yearly_sales_trend), "slope", "year"
    ) == pytest.approx([-6500] * 3)


def test_other_group_sorts_last_regardless_of_revenue(run):
    assert collect_sorted(
        run(customers.top_customers, n=2), "label_text", "position"
    ) == [
        "Rank: 1\nRev $17,000 \ncum 32%",
        "Rank: 2\nRev $13,000 \ncum 57%",
        "Rank: NA\nRev $23,000 \ncum 100%",
    ]


def test_last_customer_keeps_rank_without_other_group(run):
    assert collect_sorted(run(customers.top_customers), "rank", "position") == [
        1,
        2,
        3,
        4,
    ]


def test_purchase_mix(run):
    assert_rows(
        run(customers.purchase_mix)
        .filter("bikeshop_name = 'Alder Cycles'")
        .drop("bikeshop_name"),
        [
            ("Road", "Race", 1, 1 / 3, "33.33%", 4),
            ("Mountain", "Trail", 2, 2 / 3, "66.67%", 4),
        ],
    )


@pytest.mark.parametrize(
    "rules, name, base, tier, flags",
    [
        (
            ORIGINAL_RULES,
            "Supersix Evo Hi-Mod Utegra",
            "Supersix Evo",
            "Hi-Mod Ultegra",
            ["ultegra"],
        ),
        (
            CORRECTED_RULES,
            "Supersix Evo Hi-Mod Team",
            "Supersix Evo",
            "Hi-Mod Team",
            ["hi_mod", "team"],
        ),
        (ORIGINAL_RULES, "Scalpel 29 Carbon", "Scalpel", "29 Carbon", []),
        (
            CORRECTED_RULES,
            "Scalpel 29 Dura Ace",
            "Scalpel 29",
            "Dura Ace",
            ["dura_ace"],
        ),
        (ORIGINAL_RULES, "Trail(+ Shredder", "Trail(+", "Shredder", ["red"]),
        (ORIGINAL_RULES, "Fat CAAD1", "Fat CAAD1", "", []),
        (ORIGINAL_RULES, "Beast Mode", None, None, []),
    ],
)
def test_name_rules(spark, rules, name, base, tier, flags):
    (row,) = extract_name_features(
        make_df(spark, [(name,)], "model string"), rules
    ).collect()
    assert (row["model_base"], row["model_tier"]) == (base, tier)
    assert [keyword for keyword in KEYWORDS if row[keyword]] == flags


def test_name_rules_are_configurable(spark):
    rules = NameRules(
        [BaseRule("^big", 3)], {"electric": "e-?bike"}, {"Bg": "Big Red Dog E-Bike"}
    )
    bikes_df = make_df(spark, [(7, "Bg")], "bike_id long, model string")
    expected = (7, "Big Red Dog E-Bike", "Big Red Dog", "E-Bike", 1)
    assert_rows(extract_name_features(bikes_df, rules), [expected])


def test_reports_prune_unused_columns(run):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(run(periods.sales_by_year))
    )
    assert sorted(re.sub(r"#\w+", "", scan) for scan in scans) == [
        "bike_id,price",
        "bikeshop_id",
        "order_date,customer_id,product_id,quantity",
    ]


def test_filters_are_pushed_down_to_catalogue_scan(run):
    assert "GreaterThan(price,6000.00)" in physical_plan(run(catalogue.filter_pattern))
    plan = physical_plan(run(wide.filter_in))
    assert (
        "Inner" in plan
        and "Exchange hashpartitioning" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "plan", [line_values.quantile_bands, customers.lines_by_top_customer]
)
def test_line_labelling_scans_source_instead_of_materialized_copy(run, plan):
    scans = re.findall(r"FileScan parquet \[(row_id.*?)\]", physical_plan(run(plan)))
    assert scans and all("product_id" in scan for scan in scans)


def test_cli_runs_plan_with_options(spark, data_dirs, tmp_path, capsys):
    cli.main(
        [
            "top_customers",
            data_dirs["tidy"],
            "--n",
            "1",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "top"))
    assert collect_sorted(saved_df, "bikeshop_name", "position") == [
        "Alder Cycles",
        "Other",
    ]

    cli.main(["filter_in", data_dirs["tidy"], "--categories", "Snow"])
    stdout = capsys.readouterr().out
    assert "Fat CAAD1" in stdout and "Bad Habit" not in stdout
