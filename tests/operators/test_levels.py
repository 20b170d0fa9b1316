import pytest

from spokewise.operators import labels, levels, lumping
from tests.support.compare import assert_rows
from tests.support.frames import make_df, collect_sorted, make_indexed_df


@pytest.fixture
def sales(spark):
    records = [
        ("m", 9),
        (None, 99),
        ("z", 1),
        ("a", 2),
        ("m", 1),
        ("z", 9),
        ("m", 2),
        ("k", None),
    ]
    return make_df(
        spark, [(n, *r) for n, r in enumerate(records)], "n int, k string, v int"
    )


def get_level_order(levels_df):
    assert collect_sorted(levels_df, "level", "level") == list(
        range(1, levels_df.count() + 1)
    )
    return "".join(collect_sorted(levels_df, "k", "level"))


def test_level_ordering_strategies(sales, any_size):
    assert get_level_order(levels.levels_sorted(sales, "k")) == "akmz"
    assert get_level_order(levels.levels_by_appearance(sales, "k", ["n"])) == "mzak"
    assert (
        get_level_order(levels.levels_by_appearance(sales, "k", ["v", "n"])) == "zmak"
    )
    assert get_level_order(levels.levels_by_measure(sales, "k", "v", ["n"])) == "maz"
    assert (
        get_level_order(levels.levels_by_measure(sales, "k", "v", descending=True))
        == "zam"
    )
    assert (
        get_level_order(levels.reverse_levels(levels.levels_sorted(sales, "k")))
        == "zmka"
    )


@pytest.mark.parametrize(
    "label, position, expected",
    [("m", 1, "makz"), ("a", 3, "kmaz"), ("k", 9, "amzk"), ("?", 1, "akmz")],
)
def test_move_level_to_position(sales, label, position, expected):
    reordered = levels.move_level(
        levels.levels_sorted(sales, "k"), "k", label, position
    )
    assert get_level_order(reordered) == expected


def test_sort_by_level(sales):
    levels_df = levels.levels_by_appearance(sales, "k", ["n"])
    actual = levels.sort_by_level(sales, levels_df, "k", ["n"], descending=True)
    assert [row["n"] for row in actual.collect()] == [7, 3, 2, 5, 0, 4, 6, 1]


def test_lumping_preserves_ties_nulls_and_existing_other_label(spark, any_size):
    weights = [
        ("Other", 4),
        ("Other", 5),
        ("b", 5),
        ("c", 5),
        ("d", 1),
        ("e", 1),
        (None, 0),
    ]
    df = make_df(spark, weights, "k string, w long")
    assert_rows(
        lumping.lump_totals(df, "k", "w", 2),
        [
            ("Other", False, 1, 9),
            ("b", False, 1, 5),
            ("c", False, 1, 5),
            ("Other", True, 2, 2),
            (None, False, 1, 0),
        ],
    )
    relabelled = [("Other", w, True) if w == 1 else (k, w, False) for k, w in weights]
    assert_rows(lumping.lump_top_n(df, "k", "w", 2), relabelled)


@pytest.mark.parametrize(
    "shares, expected",
    [
        ([0.0, -0.25, -7 / 18], ["0%", "-25%", "-39%"]),
        ([0.1, 0.125, 0.125, None], ["10.0%", "12.5%", "12.5%", None]),
        ([0.1, 0.12], ["10%", "12%"]),
        ([1 / 3, 1 / 3 + 0.001], ["33.33%", "33.43%"]),
        ([0.123456], ["12%"]),
        ([0.5, 0.5 + 1e-11], ["50%", "50%"]),
    ],
)
def test_percent_label_precision_depends_on_smallest_difference(
    spark, any_size, shares, expected
):
    labelled = labels.add_percent_labels(
        make_indexed_df(spark, shares, "double"), "value", into="label"
    )
    assert collect_sorted(labelled, "label") == expected


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([1.5, -100_000.0], ["$1.50", "-$100,000.00"]),
        ([1.5, 100_001.0], ["$2", "$100,001"]),
        ([1.0, None], ["$1", None]),
    ],
)
def test_currency_labels_omit_cents_for_whole_or_large_amounts(
    spark, amounts, expected
):
    labelled = labels.add_currency_labels(
        make_indexed_df(spark, amounts, "double"), "value", into="label"
    )
    assert collect_sorted(labelled, "label") == expected
