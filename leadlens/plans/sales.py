"""Sales KPI and revenue jobs over the visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import duckdb_sql as sql
from ..operators import sales as ops, series, timing
from ..operators.slices import filter_segment
from ..sources.tables import read_category_levels, read_visits

# The segment the headline-KPI job reports on.
SEGMENT = {"countries": ["Germany", "India"], "customer_types": ["New", "Partner"], "quarter": "2024Q2"}


def conversion_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, conversions and rate with the assumed previous rate and delta."""
    return ops.conversion_kpi(read_visits(spark, data_dir))


def revenue_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue with the assumed previous total and delta."""
    return ops.revenue_kpi(read_visits(spark, data_dir))


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per sales rep with the assumed previous value and delta."""
    return ops.rep_performance(read_visits(spark, data_dir))


def deals_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals closed and the whole-number delta."""
    return ops.deals_closed(read_visits(spark, data_dir))


def avg_deal_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per lead and its gap to the benchmark."""
    return ops.avg_deal_revenue(read_visits(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month of the visit day."""
    return ops.monthly_revenue(read_visits(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and its smoothed forecast."""
    return ops.revenue_forecast(read_visits(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country code with the map maximum."""
    return ops.revenue_by_country(read_visits(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product, ranked, with the bar maximum."""
    return ops.revenue_by_product(read_visits(spark, data_dir))


def complete_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per expected product level, zero for products without visits."""
    return ops.product_revenue_by_domain(read_visits(spark, data_dir), read_category_levels(spark, data_dir))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per funnel stage as percents of the first stage listed."""
    return ops.funnel(read_visits(spark, data_dir))


def health_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall conversion rate rated against the target."""
    return ops.health(read_visits(spark, data_dir))


def compact_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product revenue with compact money labels."""
    return ops.compact_labels(read_visits(spark, data_dir))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the headline KPIs."""
    return ops.display_labels(read_visits(spark, data_dir))


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs of the reporting segment."""
    return ops.segment_kpis(filter_segment(read_visits(spark, data_dir), **SEGMENT))


def executive_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs for every country, customer type and quarter a dashboard user can pick."""
    return ops.executive_cube(read_visits(spark, data_dir))


def rep_quarter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rep's quarterly deals, rate and revenue."""
    return ops.rep_quarter_scorecard(read_visits(spark, data_dir))


def lead_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate, deals and revenue per lead source, best channel first."""
    return ops.lead_source_conversion(read_visits(spark, data_dir))


def monthly_conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, conversions and rate per calendar month."""
    return ops.monthly_conversion_trend(read_visits(spark, data_dir))


def deal_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, conversion rate and revenue per expected deal size."""
    return ops.deal_size_mix(read_visits(spark, data_dir), read_category_levels(spark, data_dir))


def rep_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals, rate and revenue per sales rep and product."""
    return ops.rep_product_matrix(read_visits(spark, data_dir))


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's revenue for the next three months, with the method's past error beside a simple one's."""
    return series.revenue_outlook(series.monthly_product_revenue(read_visits(spark, data_dir)))


def time_to_convert_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long leads of each source stay open before they convert."""
    return timing.time_to_convert_curve(read_visits(spark, data_dir))


# Reference SQL (DuckDB over the tables as views) stating what each job returns.

CONVERSION_KPI_SQL = """
WITH b AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS visits,
         CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS conversions
  FROM visits),
r AS (SELECT *, CASE WHEN visits = 0 THEN 0.0 ELSE conversions * CAST(100 AS DOUBLE) / visits END AS rate FROM b)
SELECT visits, conversions, rate, rate * CAST(0.9 AS DOUBLE) AS assumed_previous,
       rate - rate * CAST(0.9 AS DOUBLE) AS delta
FROM r
"""

REVENUE_KPI_SQL = f"""
WITH t AS (SELECT {sql.money_sum0()} AS total_revenue FROM visits)
SELECT total_revenue, total_revenue * CAST(0.85 AS DOUBLE) AS assumed_previous,
       total_revenue - total_revenue * CAST(0.85 AS DOUBLE) AS delta
FROM t
"""

REP_PERFORMANCE_SQL = f"""
WITH t AS (
  SELECT CAST(COUNT(DISTINCT sales_rep) AS BIGINT) AS reps, {sql.money_sum0()} AS rev
  FROM visits WHERE sales_rep IS NOT NULL),
m AS (SELECT reps, CASE WHEN reps > 0 THEN rev / reps END AS mean_rep_revenue FROM t)
SELECT reps, mean_rep_revenue, mean_rep_revenue * CAST(0.88 AS DOUBLE) AS assumed_previous,
       mean_rep_revenue - mean_rep_revenue * CAST(0.88 AS DOUBLE) AS delta
FROM m
"""

DEALS_CLOSED_SQL = """
WITH d AS (SELECT CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS deals FROM visits)
SELECT deals, CAST(trunc(CAST(deals AS DOUBLE) - CAST(0.9 AS DOUBLE) * CAST(deals AS DOUBLE)) AS BIGINT) AS delta
FROM d
"""

AVG_DEAL_REVENUE_SQL = f"""
WITH a AS (SELECT {sql.money_sum()} / COUNT(revenue_impact) AS avg_revenue FROM visits)
SELECT avg_revenue, CAST(1000 AS DOUBLE) AS benchmark, avg_revenue - CAST(1000 AS DOUBLE) AS gap FROM a
"""

MONTHLY_REVENUE_SQL = f"""
WITH v AS ({sql.VISITS_WITH_DAY})
SELECT strftime(visit_day, '%Y-%m') AS month, strftime(MIN(visit_day), '%b %Y') AS label,
       {sql.money_sum0()} AS revenue
FROM v WHERE visit_day IS NOT NULL GROUP BY 1
"""

REVENUE_FORECAST_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT month, revenue,
       AVG(revenue) OVER (ORDER BY month ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) * CAST(1.05 AS DOUBLE) AS forecast
FROM m
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH a AS (SELECT country_code, {sql.money_sum0()} AS revenue FROM visits
           WHERE country_code IS NOT NULL GROUP BY 1)
SELECT country_code, revenue, MAX(revenue) OVER () AS max_revenue FROM a
"""

REVENUE_BY_PRODUCT_SQL = f"""
WITH a AS (SELECT product, {sql.money_sum0()} AS revenue FROM visits
           WHERE product IS NOT NULL GROUP BY 1)
SELECT product, revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS position,
       MAX(revenue) OVER () AS max_revenue
FROM a
"""

COMPLETE_GROUPS_SQL = f"""
WITH a AS (SELECT product, {sql.money_sum0()} AS revenue FROM visits
           WHERE product IS NOT NULL GROUP BY 1)
SELECT l.level AS product, CAST(l.position AS INTEGER) AS position, COALESCE(a.revenue, 0.0) AS revenue
FROM category_levels l LEFT JOIN a ON a.product = l.level
WHERE l.dimension = 'product'
"""

FUNNEL_SQL = """
WITH a AS (SELECT funnel_stage, CAST(COUNT(*) AS BIGINT) AS rows FROM visits
           WHERE funnel_stage IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY funnel_stage DESC) AS INTEGER) AS position FROM a)
SELECT funnel_stage, rows, position,
       rows * CAST(100 AS DOUBLE) / MAX(CASE WHEN position = 1 THEN rows END) OVER () AS percent_of_first
FROM r
"""

HEALTH_BAND_SQL = f"""
WITH k AS ({CONVERSION_KPI_SQL})
SELECT rate,
       CASE WHEN rate >= 75 THEN 'Good' WHEN rate >= 50 THEN 'OK' WHEN rate < 50 THEN 'Poor' END AS band,
       rate >= 75 AS meets_target
FROM k
"""

SEGMENT_KPIS_SQL = f"""
WITH s AS (
  SELECT * FROM ({sql.VISITS_WITH_DAY}) v
  WHERE country IN ('Germany', 'India') AND customer_type IN ('New', 'Partner')
    AND visit_day >= DATE '2024-04-01' AND visit_day < DATE '2024-07-01'),
t AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS visits, CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS conversions,
         {sql.money_sum0()} AS total_revenue, CAST(COUNT(DISTINCT client_ip) AS BIGINT) AS users
  FROM s),
r AS (
  SELECT CAST(COUNT(DISTINCT sales_rep) AS BIGINT) AS reps, {sql.money_sum0()} AS rev
  FROM s WHERE sales_rep IS NOT NULL)
SELECT visits, conversions, CASE WHEN visits = 0 THEN 0.0 ELSE conversions * CAST(100 AS DOUBLE) / visits END AS rate,
       total_revenue, CASE WHEN reps > 0 THEN rev / reps END AS mean_rep_revenue, users
FROM t, r
"""

EXECUTIVE_CUBE_SQL = f"""
WITH v AS (SELECT *, {sql.quarter()} AS quarter FROM ({sql.VISITS_WITH_DAY}) d WHERE visit_day IS NOT NULL),
s AS (
  SELECT country, customer_type, quarter, CAST(COUNT(*) AS BIGINT) AS visits,
         CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS conversions, {sql.money_sum0()} AS total_revenue,
         {sql.money_sum0("CASE WHEN sales_rep IS NOT NULL THEN revenue_impact END")} AS rep_revenue,
         COUNT(DISTINCT sales_rep) AS reps, CAST(COUNT(DISTINCT client_ip) AS BIGINT) AS users
  FROM v
  GROUP BY GROUPING SETS ((quarter), (quarter, country), (quarter, customer_type), (quarter, country, customer_type))
  HAVING (GROUPING(country) = 1 OR country IS NOT NULL) AND (GROUPING(customer_type) = 1 OR customer_type IS NOT NULL))
SELECT country, customer_type, quarter, visits, conversions, conversions * CAST(100 AS DOUBLE) / visits AS rate,
       total_revenue, CASE WHEN reps > 0 THEN rep_revenue / reps END AS mean_rep_revenue, users
FROM s
"""

REP_QUARTER_SCORECARD_SQL = f"""
WITH v AS ({sql.VISITS_WITH_DAY})
SELECT sales_rep, {sql.quarter()} AS quarter, CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS deals,
       COALESCE(COUNT_IF(conversion), 0) * CAST(100 AS DOUBLE) / COUNT(*) AS rate,
       {sql.money_sum0()} AS revenue,
       {sql.money_sum()} / COUNT(revenue_impact) AS avg_revenue
FROM v WHERE sales_rep IS NOT NULL AND visit_day IS NOT NULL
GROUP BY 1, 2
"""

DISPLAY_LABELS_SQL = f"""
WITH k AS ({CONVERSION_KPI_SQL}), a AS ({AVG_DEAL_REVENUE_SQL})
SELECT printf('%.1f', rate) || '%' AS rate_label, printf('%.1f', delta) || '%' AS delta_label,
       printf('%.2f', avg_revenue) AS avg_label
FROM k, a
"""

LEAD_SOURCE_CONVERSION_SQL = f"""
WITH a AS (
  SELECT lead_source, CAST(COUNT(*) AS BIGINT) AS visits, CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS deals,
         {sql.money_sum0()} AS revenue
  FROM visits WHERE lead_source IS NOT NULL GROUP BY 1),
r AS (SELECT *, deals * CAST(100 AS DOUBLE) / visits AS rate FROM a)
SELECT lead_source, visits, deals, rate, revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY rate DESC, lead_source) AS INTEGER) AS position
FROM r
"""

MONTHLY_CONVERSION_TREND_SQL = f"""
WITH v AS ({sql.VISITS_WITH_DAY})
SELECT strftime(visit_day, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS conversions,
       COALESCE(COUNT_IF(conversion), 0) * CAST(100 AS DOUBLE) / COUNT(*) AS rate
FROM v WHERE visit_day IS NOT NULL GROUP BY 1
"""

DEAL_SIZE_MIX_SQL = f"""
WITH a AS (
  SELECT deal_size, COUNT(*) AS rows, COALESCE(COUNT_IF(conversion), 0) AS deals, {sql.money_sum0()} AS revenue
  FROM visits WHERE deal_size IS NOT NULL GROUP BY 1)
SELECT l.level AS deal_size, CAST(l.position AS INTEGER) AS position, CAST(COALESCE(a.rows, 0) AS BIGINT) AS rows,
       CASE WHEN a.rows > 0 THEN a.deals * CAST(100 AS DOUBLE) / a.rows END AS rate,
       COALESCE(a.revenue, 0.0) AS revenue
FROM category_levels l LEFT JOIN a ON a.deal_size = l.level
WHERE l.dimension = 'deal_size'
"""

REP_PRODUCT_MATRIX_SQL = f"""
SELECT sales_rep, product, CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS deals,
       COALESCE(COUNT_IF(conversion), 0) * CAST(100 AS DOUBLE) / COUNT(*) AS rate,
       {sql.money_sum0()} AS revenue
FROM visits WHERE sales_rep IS NOT NULL AND product IS NOT NULL
GROUP BY 1, 2
"""

TIME_TO_CONVERT_CURVE_SQL = f"""
WITH v AS (SELECT DISTINCT visit_id, lead_source, conversion, CAST(time_to_convert AS DOUBLE) AS days FROM visits
           WHERE lead_source IS NOT NULL AND conversion IS NOT NULL AND {sql.present("time_to_convert", True)}),
c AS (SELECT lead_source, days, COUNT(*) AS leads, COUNT_IF(conversion) AS conversions FROM v GROUP BY 1, 2),
r AS (SELECT *, SUM(leads) OVER (PARTITION BY lead_source ORDER BY days DESC) AS at_risk FROM c)
SELECT lead_source, days, CAST(at_risk AS BIGINT) AS at_risk, CAST(conversions AS BIGINT) AS conversions,
       product(1 - conversions / at_risk) OVER (PARTITION BY lead_source ORDER BY days) AS open_share
FROM r WHERE conversions > 0
"""
