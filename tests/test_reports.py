"""Tests for reports built on the order view, including row ordering."""

from datetime import date

import pytest

from starmart.model.star import StarSchema
from starmart.reports import kpis, listings, rankings, trends
from starmart.reports.counts import aggregate_counts
from starmart.storage.scratch import materialize
from tests.support.frames import make_df, rows_of


@pytest.fixture(scope="module")
def view(spark, small_dir):
    return materialize(StarSchema.from_folder(spark, small_dir).order_view, "view")


def test_delivery_kpis_and_yearly_stats(view):
    assert rows_of(kpis.delivery_kpis(view)) == [(6, 3, 3, 50.0, 50.0)]
    assert rows_of(kpis.yearly_stats(view)) == [(2024, 5, 3, 2, 60.0, 40.0)]


def test_trends_use_order_date(view):
    expected_months = [(date(2024, 1, 1), 1, 1), (date(2024, 2, 1), 2, 1)]
    assert rows_of(trends.monthly_delivery_split(view)) == expected_months
    assert rows_of(trends.weekend_split(view)) == [(2, 1)]
    heatmap = rows_of(trends.weekday_month_heatmap(view), "weekday_name", "jan", "feb")
    nonzero_rows = [row for row in heatmap if any(row[1:])]
    assert nonzero_rows == [("Thursday", 0, 1), ("Saturday", 1, 0), ("Sunday", 0, 1)]


def test_rankings_group_by_name(view):
    assert rows_of(rankings.top_customers(view)) == [("Alpha", 2, 1), ("Beta", 0, 2)]
    assert rows_of(rankings.deliveries_by_region(view)) == [
        ("East", 2, 1),
        ("West", 1, 2),
    ]
    assert rows_of(rankings.country_stats(view)) == [
        ("France", 1, 1, 0, 100.0, 1),
        ("USA", 3, 1, 2, 33.33, 2),
    ]


def test_top_customers_breaks_ties_at_cutoff_by_name(spark):
    schema = {"company": "string", "delivered_flag": "int", "not_delivered_flag": "int"}
    orders = make_df(spark, schema, [(name, 1, 0) for name in "zzbaCd"]).repartition(5)
    assert rows_of(rankings.top_customers(orders, 3)) == [
        ("z", 2, 1),
        ("C", 1, 2),
        ("a", 1, 3),
    ]


def test_country_stats_match_for_raw_and_preaggregated_orders(view):
    counts = aggregate_counts(view, "country_region", "date_value")
    assert rows_of(rankings.country_stats(counts)) == rows_of(
        rankings.country_stats(view)
    )


def test_listings_sort_by_date_descending_with_nulls_last(view):
    expected = list(zip((20, 21, 12, 11, 10, 13), range(1, 7)))
    assert rows_of(listings.order_details(view), "order_id", "position") == expected
    assert (
        rows_of(listings.latest_orders(view, 3), "order_id", "position") == expected[:3]
    )


def test_order_details_omits_missing_columns(view):
    listing = listings.order_details(view.drop("company"), ["company", "order_id"])
    assert listing.columns == ["order_id", "position"]


def test_filter_options_sort_years_numerically(spark):
    years = make_df(spark, {"year": "int"}, [(2024,), (999,), (None,), (999,)])
    assert rows_of(listings.filter_options(years)) == [
        ("year", "999", 1),
        ("year", "2024", 2),
    ]
