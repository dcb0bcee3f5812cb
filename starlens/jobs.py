"""Runnable jobs: each takes a session and a folder of Parquet tables.

A job reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``),
runs one analysis or load and returns its result as a DataFrame. Reports use
today's date as their reference date unless ``as_of`` (YYYY-MM-DD) is given. Jobs that write (loads, views, the
feed) keep their data under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starlens.plans import anomalies, approx, baskets, causes, cohorts, costing, cube, daily, forecast, integrity, magnitude, performance, persons, profile, ranking, recommendations, reports, segments, sequences, shares, trends
from starlens.session import shared_dir
from starlens.sources import exports, warehouse
from starlens.sources.star import read_customers, read_products, read_sales, read_star, read_table
from starlens.streaming import sales_feed


def _f(spark: SparkSession, folder: str) -> DataFrame:
    return read_sales(spark, folder)


def _c(spark: SparkSession, folder: str) -> DataFrame:
    return read_customers(spark, folder)


def _p(spark: SparkSession, folder: str) -> DataFrame:
    return read_products(spark, folder)


# Loading and the warehouse -------------------------------------------------

def load_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the customer export into the warehouse customer table."""
    return warehouse.load_customers_csv(spark, read_table(spark, folder, "customer_csv_lines"))


def load_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the product export into the warehouse product table."""
    return warehouse.load_products_csv(spark, read_table(spark, folder, "product_csv_lines"))


def load_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the sales export into the warehouse fact table."""
    return warehouse.load_sales_csv(spark, read_table(spark, folder, "sales_csv_lines"))


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three exports into the warehouse and report loaded and rejected counts."""
    return warehouse.warehouse_full_load(
        spark,
        read_table(spark, folder, "customer_csv_lines"),
        read_table(spark, folder, "product_csv_lines"),
        read_table(spark, folder, "sales_csv_lines"),
    )


def merge_customer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the customer table up to date from its export and say what changed."""
    return warehouse.merge_customer_export(spark, read_table(spark, folder, "customer_csv_lines"), _c(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of each customer with the time it was valid, stored as ``marts.customer_history``."""
    return warehouse.store_customer_history(spark, read_table(spark, folder, "customer_csv_lines"), _c(spark, folder))


def sales_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sales export lines failing validation."""
    return exports.sales_feed_rejects(read_table(spark, folder, "sales_csv_lines"))


def _run_feed(spark: SparkSession, folder: str) -> str:
    """Take in what has landed since the last run; a source has one feed folder, so every run goes on where the last stopped."""
    source = f"{folder.rstrip('/')}/sales_csv_lines*.parquet"
    base = f"{shared_dir(spark)}/starlens/sales_feed/{sha256(source.encode()).hexdigest()[:16]}"
    warehouse.create_gold_tables(spark)
    sales_feed.run_sales_feed(spark, source, base, fact_table=f"{warehouse.DEFAULT_DB}.fact_sales")
    return base


def sales_feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed sales lines into ``gold.fact_sales``, first delivery of each file only; returns them with their file position."""
    return sales_feed.ingested_rows(spark, _run_feed(spark, folder))


def sales_feed_stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the streaming feed rejects, with their file position and the reason."""
    return sales_feed.feed_rejects(spark, _run_feed(spark, folder))


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, lines and orders kept up to date by the streaming feed."""
    return sales_feed.monthly_revenue(spark, _run_feed(spark, folder))


def final_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's sales, given out once when the day is complete."""
    return sales_feed.final_daily_sales(spark, _run_feed(spark, folder))


def publish_report_views(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Publish the two report views; warehouse tables without rows are filled from ``folder`` first."""
    star = read_star(spark, folder)
    warehouse.fill_empty_tables(spark, star.sales, star.customers, star.products)
    return warehouse.publish_report_views(spark, as_of=as_of)


def _published(spark: SparkSession) -> None:
    """The warehouse's tables and views exist; no rows are read or written."""
    warehouse.create_gold_tables(spark)
    if not all(spark.catalog.tableExists(f"{warehouse.DEFAULT_DB}.{v}") for v in warehouse.REPORT_VIEWS):
        warehouse.publish_report_views(spark)


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and views of the warehouse namespace."""
    _published(spark)
    return warehouse.catalog_tables(spark)


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of every table and view of the warehouse namespace."""
    _published(spark)
    return warehouse.catalog_columns(spark)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return profile.table_row_counts(s.sales, s.customers, s.products)


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return integrity.referential_integrity_check(s.sales, s.customers, s.products)


# Reports -------------------------------------------------------------------

def _as_view(report: DataFrame, name: str) -> DataFrame:
    """The report, also published as a view of the session; :func:`publish_report_views` makes lasting ones."""
    report.createOrReplaceTempView(name)
    return report


def report_customers(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return _as_view(reports.report_customers(_f(spark, folder), _c(spark, folder), as_of), "report_customers")


def report_customers_at(spark: SparkSession, folder: str, as_of: str = "2022-12-31") -> DataFrame:
    """The customer report as it stood at the end of ``as_of``."""
    return reports.report_customers_at(_f(spark, folder), _c(spark, folder), as_of)


def report_products(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return _as_view(reports.report_products(_f(spark, folder), _p(spark, folder), _c(spark, folder), as_of), "report_products")


# Profiling -------------------------------------------------------------------

def customer_total(spark, folder):
    return profile.customer_total(_c(spark, folder))


def customers_by_country(spark, folder):
    return profile.customers_by_country(_c(spark, folder))


def customers_by_gender(spark, folder):
    return profile.customers_by_gender(_c(spark, folder))


def customers_by_marital_status(spark, folder):
    return profile.customers_by_marital_status(_c(spark, folder))


def customers_by_gender_marital(spark, folder):
    return profile.customers_by_gender_marital(_c(spark, folder))


def product_total(spark, folder):
    return profile.product_total(_p(spark, folder))


def products_by_category(spark, folder):
    return profile.products_by_category(_p(spark, folder))


def products_by_subcategory(spark, folder):
    return profile.products_by_subcategory(_p(spark, folder))


def products_by_line(spark, folder):
    return profile.products_by_line(_p(spark, folder))


def products_by_maintenance(spark, folder):
    return profile.products_by_maintenance(_p(spark, folder))


def products_by_cost_tier(spark, folder):
    return profile.products_by_cost_tier(_p(spark, folder))


def order_date_range(spark, folder):
    return profile.order_date_range(_f(spark, folder))


def annual_order_trend(spark, folder):
    return profile.annual_order_trend(_f(spark, folder))


def monthly_order_trend(spark, folder):
    return profile.monthly_order_trend(_f(spark, folder))


def shipping_performance(spark, folder):
    return profile.shipping_performance(_f(spark, folder))


def customer_date_range(spark, folder):
    return profile.customer_date_range(_c(spark, folder))


def new_customers_by_year(spark, folder):
    return profile.new_customers_by_year(_c(spark, folder))


def new_products_by_year(spark, folder):
    return profile.new_products_by_year(_p(spark, folder))


def product_date_range(spark, folder):
    return profile.product_date_range(_p(spark, folder))


def measure_statistics(spark, folder):
    return profile.measure_statistics(_f(spark, folder))


def measure_null_counts(spark, folder):
    return profile.measure_null_counts(_f(spark, folder))


def business_volume(spark, folder):
    return profile.business_volume(_f(spark, folder))


def order_level_statistics(spark, folder):
    return profile.order_level_statistics(_f(spark, folder))


def median_sales_amount(spark, folder):
    return profile.median_sales_amount(_f(spark, folder))


# Magnitude -----------------------------------------------------------------

def revenue_by_country(spark, folder):
    return magnitude.revenue_by_country(_f(spark, folder), _c(spark, folder))


def revenue_by_gender(spark, folder):
    return magnitude.revenue_by_gender(_f(spark, folder), _c(spark, folder))


def revenue_by_marital_status(spark, folder):
    return magnitude.revenue_by_marital_status(_f(spark, folder), _c(spark, folder))


def revenue_by_category(spark, folder):
    return magnitude.revenue_by_category(_f(spark, folder), _p(spark, folder))


def revenue_by_subcategory(spark, folder):
    return magnitude.revenue_by_subcategory(_f(spark, folder), _p(spark, folder))


def revenue_by_product_line(spark, folder):
    return magnitude.revenue_by_product_line(_f(spark, folder), _p(spark, folder))


def annual_revenue_by_category(spark, folder):
    return magnitude.annual_revenue_by_category(_f(spark, folder), _p(spark, folder))


def annual_revenue_by_country(spark, folder):
    return magnitude.annual_revenue_by_country(_f(spark, folder), _c(spark, folder))


def revenue_by_age_gender(spark, folder):
    return magnitude.revenue_by_age_gender(_f(spark, folder), _c(spark, folder))


# Ranking -------------------------------------------------------------------

def top_products(spark, folder):
    return ranking.top_products(_f(spark, folder), _p(spark, folder))


def bottom_products(spark, folder):
    return ranking.bottom_products(_f(spark, folder), _p(spark, folder))


def top_customers(spark, folder):
    return ranking.top_customers(_f(spark, folder), _c(spark, folder))


def most_active_customers(spark, folder):
    return ranking.most_active_customers(_f(spark, folder), _c(spark, folder))


def top_products_per_category(spark, folder):
    return ranking.top_products_per_category(_f(spark, folder), _p(spark, folder))


def top_customers_per_country(spark, folder):
    return ranking.top_customers_per_country(_f(spark, folder), _c(spark, folder))


def product_rank_yoy(spark, folder):
    return ranking.product_rank_yoy(_f(spark, folder), _p(spark, folder))


# Change over time ------------------------------------------------------------

def monthly_performance(spark, folder):
    return trends.monthly_performance(_f(spark, folder))


def revenue_growth_yoy(spark, folder):
    return trends.revenue_growth_yoy(_f(spark, folder))


def revenue_growth_mom(spark, folder):
    return trends.revenue_growth_mom(_f(spark, folder))


def monthly_customer_acquisition(spark, folder):
    return trends.monthly_customer_acquisition(_c(spark, folder))


def seasonal_revenue(spark, folder):
    return trends.seasonal_revenue(_f(spark, folder))


def revenue_moving_average(spark, folder):
    return trends.revenue_moving_average(_f(spark, folder))


def cumulative_revenue_orders(spark, folder):
    return trends.cumulative_revenue_orders(_f(spark, folder))


def cumulative_units(spark, folder):
    return trends.cumulative_units(_f(spark, folder))


def cumulative_customers(spark, folder):
    return trends.cumulative_customers(_c(spark, folder))


def cumulative_revenue_by_category(spark, folder):
    return trends.cumulative_revenue_by_category(_f(spark, folder), _p(spark, folder))


def running_average_order_value(spark, folder):
    return trends.running_average_order_value(_f(spark, folder))


# Performance -------------------------------------------------------------------

def product_vs_category_average(spark, folder):
    return performance.product_vs_category_average(_f(spark, folder), _p(spark, folder))


def product_performance_yoy(spark, folder):
    return performance.product_performance_yoy(_f(spark, folder), _p(spark, folder))


def revenue_vs_rolling_average(spark, folder):
    return performance.revenue_vs_rolling_average(_f(spark, folder))


def customer_vs_average(spark, folder):
    return performance.customer_vs_average(_f(spark, folder), _c(spark, folder))


def product_profit_margin(spark, folder):
    return performance.product_profit_margin(_f(spark, folder), _p(spark, folder))


# Segmentation --------------------------------------------------------------------

def product_cost_segments(spark, folder):
    return segments.product_cost_segments(_p(spark, folder))


def customer_spending_segments(spark, folder):
    return segments.customer_spending_segments(_f(spark, folder), _c(spark, folder))


def product_revenue_segments(spark, folder):
    return segments.product_revenue_segments(_f(spark, folder), _p(spark, folder))


def customer_frequency_segments(spark, folder):
    return segments.customer_frequency_segments(_f(spark, folder), _c(spark, folder))


# Part to whole -----------------------------------------------------------------

def category_revenue_share(spark, folder):
    return shares.category_revenue_share(_f(spark, folder), _p(spark, folder))


def country_revenue_share(spark, folder):
    return shares.country_revenue_share(_f(spark, folder), _c(spark, folder))


def subcategory_revenue_share(spark, folder):
    return shares.subcategory_revenue_share(_f(spark, folder), _p(spark, folder))


def demographic_revenue_share(spark, folder):
    return shares.demographic_revenue_share(_f(spark, folder), _c(spark, folder))


def product_pareto(spark, folder):
    return shares.product_pareto(_f(spark, folder), _p(spark, folder))


# Customers, baskets and outlook ------------------------------------------------

def customer_cohort_retention(spark, folder):
    return cohorts.customer_cohort_retention(_f(spark, folder))


def products_bought_together(spark, folder):
    return baskets.products_bought_together(_f(spark, folder))


def purchase_sequences(spark, folder):
    return sequences.purchase_sequences(_f(spark, folder), _p(spark, folder))


def product_recommendations(spark, folder):
    return recommendations.product_recommendations(_f(spark, folder))


def revenue_change_causes(spark, folder):
    return causes.revenue_change_causes(_f(spark, folder), _p(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with every subtotal, published as ``marts.sales_cube``."""
    return warehouse.publish_table(cube.sales_cube(_f(spark, folder), _c(spark, folder), _p(spark, folder)), "sales_cube")


def revenue_forecast(spark, folder):
    return forecast.revenue_forecast(_f(spark, folder), _p(spark, folder))


def customer_repurchase_scores(spark, folder):
    return forecast.customer_repurchase_scores(_f(spark, folder))


def resolve_duplicate_customers(spark, folder):
    return persons.resolve_duplicate_customers(_c(spark, folder))


def profit_by_cost_in_force(spark, folder):
    return costing.profit_by_cost_in_force(_f(spark, folder), _p(spark, folder))


# Day by day ----------------------------------------------------------------------

def open_shipments_by_day(spark, folder):
    return daily.open_shipments_by_day(_f(spark, folder), _c(spark, folder))


def unusual_sales_days(spark, folder):
    return anomalies.unusual_sales_days(_f(spark, folder), _p(spark, folder))


def active_customers_by_day(spark, folder):
    return daily.active_customers_by_day(_f(spark, folder))


# Approximate figures -----------------------------------------------------------

def approx_customers_by_country(spark, folder):
    return approx.approx_customers_by_country(_f(spark, folder), _c(spark, folder))


def approx_median_sales_amount(spark, folder):
    return approx.approx_median_sales_amount(_f(spark, folder))


def approx_business_volume(spark, folder):
    return approx.approx_business_volume(_f(spark, folder))


def approx_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Rough customer counts of any span of months, from the summaries that it stores as ``marts.daily_customers``."""
    return approx.approx_customers_by_period(warehouse.publish_table(approx.daily_customer_sketches(_f(spark, folder)), "daily_customers"))
