"""RFM (recency, frequency, monetary) metrics, quintile scores, segments and their revenue share.

Scores are equal-count tiles over all customers.  They are computed with the
distributed ranking of :mod:`retailcycle.operators.ranking`, never with an
unpartitioned ``ntile`` window that would pull every customer into one task.

By default recency is tiled in ascending idle days, so the customers idle
longest get recency score 5 and the labels ``Champions`` and ``New Customers``
go to the *least* recent buyers.  Anyone acting on the labels wants
``recent_is_best=True``, which tiles recency in descending idle days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcycle.functions import (
    calendar_days,
    first_match_band,
    half_even_ratio_decimal,
    half_up_ratio,
    money_sum,
    with_scalars,
)
from retailcycle.operators.churn import _until, end_of_data, order_revenue
from retailcycle.operators.ranking import with_ntile


def rfm_metrics(orders: DataFrame, items: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """``customer_id, recency, frequency, monetary`` for every customer with ordered items.

    Recency counts calendar days from the last order with items to the end of
    the data, which comes from all orders, including those without items.
    """
    orders = _until(orders, as_of)
    paired = orders.filter(F.col("customer_id").isNotNull()).join(order_revenue(items), "order_id")
    per_customer = paired.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum(F.col("order_revenue")).alias("monetary"),
    )
    return with_scalars(per_customer, end_of_data(orders, as_of)).select(
        "customer_id",
        calendar_days("_last", "end_date").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5, recent_is_best: bool = False) -> DataFrame:
    """Three independent quintile scores, ties broken by customer id, larger tiles first."""
    recency_order = F.col("recency").desc_nulls_last() if recent_is_best else F.col("recency").asc_nulls_first()
    scored = with_ntile(metrics, [recency_order, F.col("customer_id").asc()], tiles, "recency_score")
    scored = with_ntile(
        scored, [F.col("frequency").asc_nulls_first(), F.col("customer_id").asc()], tiles, "frequency_score"
    )
    scored = with_ntile(
        scored, [F.col("monetary").asc_nulls_first(), F.col("customer_id").asc()], tiles, "monetary_score"
    )
    return scored.select(
        "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score"
    )


def rfm_segment(r: str = "recency_score", f: str = "frequency_score", m: str = "monetary_score"):
    """Segment label from the three scores; the first matching rule wins."""
    rs, fs, ms = F.col(r), F.col(f), F.col(m)
    return first_match_band(
        [
            ((rs >= 4) & (fs >= 4) & (ms >= 4), "Champions"),
            ((fs >= 4) & (ms >= 3), "Loyal Customers"),
            ((rs <= 2) & (fs >= 3), "At Risk"),
            ((rs >= 4) & (fs <= 2), "New Customers"),
        ],
        "Others",
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scores with their ``rfm_segment``."""
    return scores.withColumn("rfm_segment", rfm_segment())


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Size, revenue and revenue share (five decimals) of each segment present."""
    per_segment = segments.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("number_of_customers"),
        money_sum(F.col("monetary")).alias("total_revenue"),
    )
    overall = per_segment.agg(money_sum(F.col("total_revenue")).alias("overall_revenue"))
    return with_scalars(per_segment, overall).select(
        "rfm_segment",
        "number_of_customers",
        "total_revenue",
        "overall_revenue",
        half_up_ratio(F.col("total_revenue"), F.col("overall_revenue"), unit_scale=3).alias("revenue_percentage"),
    )


def rfm_revenue_share(summary: DataFrame) -> DataFrame:
    """Each segment's share of all revenue, one decimal, exact halves to even, for the chart."""
    return summary.select(
        "rfm_segment",
        half_even_ratio_decimal(F.col("total_revenue"), F.col("overall_revenue"), scale=1, unit_scale=3)
        .cast("double")
        .alias("share_percentage"),
    )


def rfm_segment_ranking(summary: DataFrame) -> DataFrame:
    """Segments with their positions by number of customers and by revenue share, highest first."""
    name = F.col("rfm_segment").asc_nulls_first()
    by_size = Window.orderBy(F.col("number_of_customers").desc(), name)
    by_revenue = Window.orderBy(F.col("revenue_percentage").desc_nulls_last(), name)
    return summary.select(
        *summary.columns,
        F.row_number().over(by_size).alias("size_position"),
        F.row_number().over(by_revenue).alias("revenue_position"),
    )


# --- Reference SQL (DuckDB) over store_orders and store_order_items.

RFM_METRICS_CTE = """
end_of_data AS (SELECT max(order_date) AS end_date FROM store_orders),
order_revenue AS (
    SELECT order_id, sum(price * quantity) AS order_revenue FROM store_order_items GROUP BY order_id
),
rfm_metrics AS (
    SELECT o.customer_id,
           date_diff('day', CAST(max(o.order_date) AS DATE), CAST((SELECT end_date FROM end_of_data) AS DATE))::INTEGER
               AS recency,
           count(DISTINCT o.order_id)::BIGINT AS frequency,
           CAST(sum(r.order_revenue) AS DECIMAL(38,3)) AS monetary
    FROM store_orders o JOIN order_revenue r ON r.order_id = o.order_id
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.customer_id
),
rfm_scores AS (
    SELECT *,
           ntile(5) OVER (ORDER BY recency ASC NULLS FIRST, customer_id)::INTEGER AS recency_score,
           ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id)::INTEGER AS frequency_score,
           ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id)::INTEGER AS monetary_score
    FROM rfm_metrics
),
rfm_segments AS (
    SELECT *,
           CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
                WHEN frequency_score >= 4 AND monetary_score >= 3 THEN 'Loyal Customers'
                WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
                WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New Customers'
                ELSE 'Others' END AS rfm_segment
    FROM rfm_scores
),
rfm_summary AS (
    SELECT rfm_segment, number_of_customers, total_revenue,
           CAST(sum(total_revenue) OVER () AS DECIMAL(38,3)) AS overall_revenue
    FROM (SELECT rfm_segment, count(*)::BIGINT AS number_of_customers,
                 CAST(sum(monetary) AS DECIMAL(38,3)) AS total_revenue
          FROM rfm_segments GROUP BY rfm_segment)
)"""

RFM_METRICS_SQL = f"WITH {RFM_METRICS_CTE}\nSELECT * FROM rfm_metrics"
RFM_SCORES_SQL = f"WITH {RFM_METRICS_CTE}\nSELECT * FROM rfm_scores"
RFM_SEGMENTS_SQL = f"WITH {RFM_METRICS_CTE}\nSELECT * FROM rfm_segments"

RFM_SUMMARY_SQL = f"""
WITH {RFM_METRICS_CTE},
scaled AS (SELECT *, (total_revenue * 1000)::HUGEINT AS a, (overall_revenue * 1000)::HUGEINT AS b FROM rfm_summary)
SELECT rfm_segment, number_of_customers, total_revenue, overall_revenue,
       CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE sign(a) * sign(b) * ((2 * abs(a) * 10000000 + abs(b)) // (2 * abs(b)))::DOUBLE / 100000 END
           AS revenue_percentage
FROM scaled
"""

RFM_SEGMENT_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY number_of_customers DESC, rfm_segment)::INTEGER AS size_position,
       row_number() OVER (ORDER BY revenue_percentage DESC NULLS LAST, rfm_segment)::INTEGER AS revenue_position
FROM ({RFM_SUMMARY_SQL})
"""

RFM_REVENUE_SHARE_SQL = f"""
WITH {RFM_METRICS_CTE},
scaled AS (SELECT rfm_segment, abs(total_revenue * 1000)::HUGEINT * 1000 AS n, abs(overall_revenue * 1000)::HUGEINT AS d,
                  sign(total_revenue) * sign(overall_revenue) AS sg
           FROM rfm_summary),
q AS (SELECT *, CASE WHEN d IS NULL OR d = 0 THEN NULL ELSE n // d END AS q FROM scaled)
SELECT rfm_segment,
       sg * (q + CASE WHEN 2 * (n - q * d) > d THEN 1 WHEN 2 * (n - q * d) = d AND q % 2 = 1 THEN 1 ELSE 0 END)::DOUBLE / 10
           AS share_percentage
FROM q
"""
