import pytest
from pyspark.sql.functions import col, lit

from spokewise.operators import columns, filters
from tests.support.compare import assert_rows
from tests.support.frames import make_df, collect_sorted, make_indexed_df


@pytest.fixture
def dotted(spark):
    schema = "`...1` long, model string, `order.id` long, `order.date` date, Model_2 decimal(3,1)"
    return make_df(spark, [], schema)


def test_names_with_dots_can_be_selected_and_dropped(dotted):
    assert columns.select_columns(dotted, "order.id", "...1").columns == [
        "order.id",
        "...1",
    ]
    assert columns.drop_columns(dotted, "...1", "order.id", "Model_2").columns == [
        "model",
        "order.date",
    ]
    assert "Model_2" not in columns.drop_matching(dotted, "model_[0-9]").columns


def test_error_lists_all_missing_columns(dotted):
    with pytest.raises(ValueError, match="lacks required columns: price, city"):
        columns.drop_columns(dotted, "price", "model", "city")


def test_first_matching_selector_determines_column_position(dotted):
    selectors = (
        columns.containing("DATE"),
        columns.containing("order"),
        "Model_2",
        "order.id",
    )
    reordered = columns.reorder_columns(dotted, *selectors)
    assert reordered.columns == ["order.date", "order.id", "Model_2", "...1", "model"]


def test_select_by_type(dotted):
    assert columns.select_by_type(dotted, "numeric").columns == [
        "...1",
        "order.id",
        "Model_2",
    ]
    assert columns.select_by_type(dotted, "text").columns == ["model"]
    with pytest.raises(ValueError, match="type class"):
        columns.select_by_type(dotted, "money")


def test_names_are_normalized(dotted):
    expected = ["___1", "model", "order_id", "order_date", "Model_2"]
    assert columns.normalize_names(dotted).columns == expected


def test_colliding_names_are_rejected(dotted):
    with pytest.raises(ValueError, match="collide: ORDER_ID, order_id"):
        columns.normalize_names(dotted.withColumn("ORDER_ID", lit(1)))
    with pytest.raises(ValueError, match="collide"):
        columns.derive_columns(dotted, MODEL=lit(1))


def test_derived_columns_can_reference_earlier_ones(spark):
    value = col("value")
    df = columns.derive_columns(
        make_indexed_df(spark, [2]), value=value + 1, doubled=value * 2
    )
    assert_rows(df, [(0, 3, 6)])


def test_separate_column_pads_missing_fields_and_drops_extra_fields(spark):
    df = make_indexed_df(
        spark, ["a - b", "a - b - c - d", " -  - ", "", None], "string"
    )
    split_df = columns.separate_column(
        df.select("value", "n"), "value", ["x", "y", "z"], " - "
    )
    assert split_df.columns == ["x", "y", "z", "n"]
    expected = [
        ("a", "b", None),
        ("a", "b", "c"),
        ("", "", ""),
        ("", None, None),
        (None,) * 3,
    ]
    assert_rows(split_df.drop("n"), expected)


def test_filters_exclude_bounds_and_nulls(spark):
    df = make_indexed_df(spark, [1, 2, 3, None])
    assert collect_sorted(filters.filter_range(df, "value", 1, 3), "value") == [2]
    assert collect_sorted(filters.filter_above_mean(df, "value"), "value") == [3]
    assert collect_sorted(filters.filter_in(df, "value", [1, 9]), "value") == [1]
    assert collect_sorted(filters.filter_in(df, "value", [1, None]), "value") == [
        1,
        None,
    ]


def test_mean_is_compared_exactly(spark):
    df = make_indexed_df(spark, [2**62, 2**62, 2**62 + 1])
    assert collect_sorted(filters.filter_above_mean(df, "value"), "n") == [2]
