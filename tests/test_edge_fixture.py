"""Hand-computed results on the tiny edge star pin the arithmetic and NULL rules."""

import pytest

from starlens.plans import magnitude, performance, profile, ranking, reports, segments, shares, trends
from tests.edge_star import AS_OF, D, edge_star


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cost_bands_send_null_to_last_band(star):
    _, _, p = star
    tiers = dict(rows(profile.products_by_cost_tier(p)))
    assert tiers == {"No Cost": 1, "1-Low (1$-100$)": 1, "3-High (501$-1500$)": 1, "4-Premium (>1500$)": 1}
    segs = dict(rows(segments.product_cost_segments(p)))
    assert segs == {"Below $100": 1, "$100 - $500": 1, "$501 - $1,000": 1, "Above $1,000": 1}


def test_date_range_counts_calendar_boundaries(star):
    f, _, _ = star
    assert rows(profile.order_date_range(f)) == [(D("2020-01-31"), D("2022-02-11"), 2, 25)]


def test_shipping_average_truncates(star):
    f, _, _ = star
    assert rows(profile.shipping_performance(f)) == [(7, 2, -1, 4)]


def test_measures_and_median(star):
    f, _, _ = star
    stats = profile.measure_statistics(f).first()
    assert stats.total_order_line == 9
    assert stats.total_revenue == 11108
    assert stats.avg_sales_amount == 1388
    assert stats.max_quantity == 200
    assert rows(profile.median_sales_amount(f)) == [(950.0,)]


def test_revenue_by_country_shares_and_unmatched_group(star):
    f, c, _ = star
    got = {r.country: (r.customers, r.total_revenue, r.revenue_pct, r.revenue_per_customer)
           for r in magnitude.revenue_by_country(f, c).collect()}
    assert got == {"DE": (2, 10051, 90.48, 5025), "FR": (1, 1007, 9.07, 1007), None: (2, 50, 0.45, 25)}


def test_namesakes_merge_and_names_keep_the_space(star):
    f, c, _ = star
    got = rows(ranking.top_customers_per_country(f, c))
    assert ("DE", "Ann Lee", 10051, 1) in got
    assert ("FR", "Bo ", 1007, 1) in got
    assert (None, " ", 50, 1) in got


def test_previous_year_means_adjacent_year_only_for_ranks(star):
    f, _, p = star
    rank = {(r.product_name, r.order_year): r for r in ranking.product_rank_yoy(f, p).collect()}
    assert rank[("Helmet", 2022)].ranking_status == "New"
    perf = {(r.product_name, r.order_year): r for r in performance.product_performance_yoy(f, p).collect()}
    helmet = perf[("Helmet", 2022)]
    assert (helmet.previous_year_revenue, helmet.revenue_growth_pct, helmet.performance_trend) == (3151, -36.53, "Decline")


def test_moving_average_and_running_order_value_truncate(star):
    f, _, _ = star
    assert [(r.total_revenue, r.moving_avg_3_month) for r in trends.revenue_moving_average(f).collect()] == [
        (4151, 4151), (4000, 4075), (900, 3017), (2050, 2316)]
    assert [(r.average_order_value, r.running_average_order_value)
            for r in trends.running_average_order_value(f).collect()] == [
        (4151, 4151), (2000, 3075), (900, 2350), (1025, 2019)]


def test_unmatched_lines_add_no_dimension_customers(star):
    f, c, _ = star
    got = {(r.gender, r.marital_status): (r.total_customers, r.total_revenue)
           for r in shares.demographic_revenue_share(f, c).collect()}
    assert got[(None, None)] == (0, 50)


def test_customer_report(star):
    f, c, _ = star
    got = {r.customer_key: r for r in reports.report_customers(f, c, AS_OF).collect()}
    ann = got[1]
    assert (ann.age, ann.age_group, ann.customer_lifespan_months, ann.lifetime_revenue) == (49, "Under 50", 12, 5051)
    assert (ann.customer_segment, ann.avg_order_value, ann.average_monthly_spend, ann.recency_months) == ("VIP", 2525, 420, 49)
    assert (got[2].age, got[2].customer_segment) == (61, "Regular")
    assert got[3].lifetime_revenue == 1000
    assert 4 not in got
    assert got[None].total_orders == 2
    # The age breakdown counts calendar years, so customer 1 is 50 there.
    banded = {(r.age_group, r.gender): r.customers for r in magnitude.revenue_by_age_gender(f, c, AS_OF).collect()}
    assert banded[("50-59", "Female")] == 1
    assert banded[("60-69", "Female")] == 1


def test_product_report(star):
    f, c, p = star
    got = {r.product_name: r for r in reports.report_products(f, p, c, AS_OF).collect()}
    helmet = got["Helmet"]
    assert (helmet.total_revenue, helmet.total_profit, helmet.average_units_per_order) == (5151, 1051, 13)
    assert (helmet.average_monthly_revenue, helmet.profit_margin_pct, helmet.customer_reach_pct) == (206.04, 20.4, 50.0)
    assert {n: r.product_segment for n, r in got.items()} == {
        "Helmet": "High Revenue", "Bike": "High Revenue", "Cap": "Medium Revenue", None: "Low Revenue"}
    assert {n: r.profit_segment for n, r in got.items()} == {
        "Bike": "High Profit", "Helmet": "High Profit", None: "Medium Profit", "Cap": "Low Profit"}
