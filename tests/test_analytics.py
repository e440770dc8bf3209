"""Tests for analytics with no plain SQL equivalent: estimates, predictions and entity resolution."""

from collections import defaultdict
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from starmart.analytics import firms, queries
from starmart.analytics.forecast import forecast_monthly_orders
from starmart.analytics.risk import undelivered_risk
from starmart.sources.landed import LandedTables
from starmart.sources.schemas import DB_ORDERS
from tests.support.frames import connect_duckdb, make_df, rows_of
from tests.support.plain_sql import ReferenceSql

SQL = ReferenceSql()
NEW_YEAR = date(2024, 1, 1)

CUSTOMER_SCHEMA = dict.fromkeys(
    ["customer_code", "source", "company", "city", "country_region"], "string"
)
MONTHLY_COUNTS_SCHEMA = {
    "region_name": "string",
    "month_start": "date",
    **dict.fromkeys(["total_orders", "delivered", "not_delivered"], "bigint"),
}


@pytest.mark.parametrize("scale", ["sf0.1", "awkward"])
def test_active_customers_are_estimated_within_three_percent(
    spark, data_dir, awkward_dir, scale
):
    source_dir = awkward_dir if scale == "awkward" else str(data_dir / scale)
    exact = sorted(
        connect_duckdb(source_dir)
        .sql(SQL.statement("exact_active_customers"))
        .fetchall()
    )
    estimated = sorted(rows_of(queries.approx_active_customers(spark, source_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.03
    )


def area_under_curve(scores, labels):
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_beats_carrier_baseline_on_holdout_orders(spark, data_dir, scale):
    orders = pd.read_parquet(data_dir / scale / "db_orders.parquet").set_index(
        "order_id"
    )
    carrier = orders.ship_via.fillna(-1)
    undelivered = orders.shipped_date.isna().astype(int)
    train_mask = orders.order_date < str(NEW_YEAR)
    baseline_scores = carrier.map(
        undelivered[train_mask].groupby(carrier[train_mask]).mean()
    )

    scored = (
        queries.undelivered_risk(spark, str(data_dir / scale))
        .toPandas()
        .set_index("order_id")
    )
    assert sorted(scored.index) == sorted(
        orders.index[orders.order_date >= str(NEW_YEAR)]
    )
    labels = undelivered[scored.index]
    assert scored.not_delivered.tolist() == labels.tolist()
    baseline_auc = area_under_curve(baseline_scores[scored.index], labels)
    assert area_under_curve(scored.risk, labels) > baseline_auc + 0.02


def test_risk_model_has_no_target_leakage(spark, data_dir):
    orders = LandedTables(spark, str(data_dir / "sf0.001"))["db_orders"]
    masked_df = orders.withColumns(
        {
            "status_id": lit(0),
            "shipped_date": when(
                F.year("order_date") < NEW_YEAR.year, orders.shipped_date
            ),
        }
    )
    scores, masked_scores = (
        undelivered_risk(df, NEW_YEAR) for df in (orders, masked_df.repartition(5))
    )
    assert dict(rows_of(scores, "order_id", "risk")) == dict(
        rows_of(masked_scores, "order_id", "risk")
    )


@pytest.mark.parametrize("history", [[], [(1, None, None, "2023-01-01")]])
def test_risk_model_scores_orders_with_little_or_no_history(spark, history):
    outlier = (
        3,
        "?",
        9,
        "2024-06-01",
        "0001-01-01",
        None,
        0,
        77,
        "-9999999999.99",
        "Nowhere",
    )
    orders = make_df(
        spark, DB_ORDERS, [*history, (2, None, None, "2024-01-01"), outlier, (4,)]
    )
    risks = dict(rows_of(undelivered_risk(orders, NEW_YEAR), "order_id", "risk"))
    assert risks.keys() == {2, 3} and all(0 <= risk <= 1 for risk in risks.values())


def test_forecast_beats_seasonal_naive_baseline_on_holdout_months(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    view = connect_duckdb(source_dir).sql(SQL.statement("order_view"))
    monthly_rows = view.aggregate("region_name, year, month, count(*)").fetchall()
    counts = defaultdict(int, {row[:3]: row[3] for row in monthly_rows})
    model_error = naive_error = 0
    result = queries.forecast_monthly_orders(spark, source_dir)
    for region, month, actual, forecast in result.collect():
        assert actual == counts[region, 2024, month.month]
        model_error += abs(forecast - actual)
        naive_error += abs(counts[region, 2023, month.month] - actual)
    assert model_error < 0.6 * naive_error


def run_forecast(spark, monthly_counts):
    rows = [
        (region, month, n_orders, 0, 0) for region, month, n_orders in monthly_counts
    ]
    result = forecast_monthly_orders(
        make_df(spark, MONTHLY_COUNTS_SCHEMA, rows), NEW_YEAR
    )
    return {
        (row.region_name, row.month_start.month): row[2:] for row in result.collect()
    }


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    history = [
        (region, date(2021 + year, month, 1), level * (3 if month == 12 else 1))
        for region, levels in {"up": (100, 200, 300), "down": (250, 150, 50)}.items()
        for year, level in enumerate(levels)
        for month in range(1, 13)
    ]
    holdout = [("up", NEW_YEAR, 10**6), ("new", NEW_YEAR, 5)]
    result = run_forecast(spark, history + holdout)
    assert len(result) == 24
    assert (result["up", 1], result["up", 12]) == ((10**6, 400), (0, 1200))
    assert result["down", 6] == (0, 0)


@pytest.mark.parametrize("n_months", [0, 1, 14])
def test_short_constant_history_gives_constant_forecast(spark, n_months):
    history = [("r", date(2023 - n // 12, 12 - n % 12, 1), 50) for n in range(n_months)]
    assert list(run_forecast(spark, history).values()) == [(0, 50)] * (
        12 if n_months else 0
    )


def test_linking_matches_name_variants_without_false_positives(spark):
    # Synthetic customers. Codes with the same first letter belong to the same firm.
    customers = [
        ("a1", "db", "Brümel Provisions Ltd.", "Lyon", "France"),
        ("a0", "xl", "BRUMEL  PROVISIONS & Co", "LYON", None),
        ("a2", "xl", "Brümel Provsions", "Lyon", "France"),
        ("a3", "xl", "Brümel Porvisions S.A.", None, "France"),
        ("b1", "db", "Tarvik Grocers", "Oslo", "Norway"),
        ("b2", "xl", "Tarvik Grocers GmbH", "Bergen", "Norway"),
        ("c1", "db", "Corner Bakery", "Reno", "USA"),
        ("d1", "db", "Corner Bakery", "Waco", "USA"),
        ("e1", "xl", "Corner Bakery", "Erie", "USA"),
        ("f1", "xl", "Corner Bakery", None, "USA"),
        ("g1", "db", "Hollis Imports", "York", "England"),
        ("h1", "xl", "Hollis Imports", "Lima", "Peru"),
        ("i1", "db", "Market Hall 12", "Rome", "Italy"),
        ("j1", "xl", "Market Hall 13", "Rome", "Italy"),
        ("k1", "db", "Alfa", "Rome", "Italy"),
        ("l1", "xl", "Alma", "Rome", "Italy"),
        ("m1", "db", None, "Rome", "Italy"),
        ("n1", "xl", " - ", "Rome", "Italy"),
        ("o1", "db", "SARL Dupontier Freres", "Nice", "France"),
        ("o2", "db", "SAS Dupontier Freres", "Nice", "France"),
        ("o3", "xl", "Dupontier Freres SARL", "Nice", "France"),
        ("p1", "db", "Baker Trading", "Hull", "England"),
        ("q1", "db", "Maker Trading", "Hull", "England"),
        ("r1", "db", "Mayer Trading", "Hull", "England"),
        ("r2", "xl", "MAYER TRADING", "Hull", "England"),
        ("s1", "xl", "Meyer Trading", "Hull", "England"),
    ]
    linked = firms.link_similar_customers(make_df(spark, CUSTOMER_SCHEMA, customers))
    expected = {code: f"{code[0]}1" for code, *_ in customers}
    assert dict(rows_of(linked, "customer_code", "firm_code")) == expected
    assert set(rows_of(linked.where("firm_size > 1"), "firm_name", "firm_size")) == {
        ("Brümel Provisions Ltd.", 4),
        ("Tarvik Grocers", 2),
        ("SARL Dupontier Freres", 3),
        ("Mayer Trading", 2),
    }


def test_matching_ignores_separators_after_greek_sigma(spark):
    names = {"a": "ΟΔΟΣ ΑΛΦΑ", "b": "ΟΔΟΣΑΛΦΑ", "c": "ΟΔΟΣ.ΑΛΦΑ"}
    customers = [
        (code, "db" if code == "a" else "xl", name, "Kos")
        for code, name in names.items()
    ]
    matches = firms.match_across_sources(make_df(spark, CUSTOMER_SCHEMA, customers))
    assert sorted(rows_of(matches)) == [("b", 1, "a"), ("c", 1, "a")]


def test_linking_preserves_exact_matches_and_adds_fuzzy_matches(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    linked = queries.link_similar_customers(spark, source_dir)
    firm_codes = dict(rows_of(linked, "customer_code", "firm_code"))
    sheet_customers = queries.match_customers_across_sources(
        spark, source_dir
    ).collect()
    exact_matches = [row for row in sheet_customers if row.n_matches]
    assert all(
        firm_codes[row.customer_code] == firm_codes[row.matched_code]
        for row in exact_matches
    )
    n_linked = sum(
        firm_codes[row.customer_code] != row.customer_code for row in sheet_customers
    )
    assert len(exact_matches) < n_linked < 1.5 * len(exact_matches)


def test_top_firms_aggregates_across_linked_customer_codes(spark, awkward_dir):
    top_firm = queries.top_firms(spark, awkward_dir).first()
    assert (
        top_firm.firm_code,
        top_firm.firm_size,
        top_firm.total_orders,
        top_firm.delivered,
    ) == ("EX_7", 3, 3, 3)
