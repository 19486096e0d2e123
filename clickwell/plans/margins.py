"""What each day's sales earned, at the prices in force when they were paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators import cdc
from clickwell.plans import expected_sql as _sql
from clickwell.plans.access_log import click_events
from clickwell.plans.binlog import changes

PRICE, COST = "groupon_sale_price_avg", "merchtype_supplyprice_avg"


def daily_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue, cost and margin per day and product category.

    An offer paid in an order is one sale, however often it is reported. It keeps
    the prices of its first payment event, whatever changes later. Sales of
    offers that were unknown, deleted or without prices then count as unpriced."""
    paid = click_events(spark, data_dir).where("eventType = 'pay' and ts is not null and orderId <> 0")
    sales = paid.groupBy("orderId", "grouponId").agg(F.min("ts").alias("ts"), F.min_by("tss", "ts").alias("tss"))
    offers = cdc.product_versions(changes(spark, data_dir)).select("groupon_id", "es", "until", "op", "category_id", PRICE, COST)
    then = (F.col("grouponId") == F.col("groupon_id")) & (F.col("es") <= F.col("ts")) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    valued = sales.join(offers, then, "left").withColumn("known", F.coalesce(F.col("op") != "DELETE", F.lit(False)))
    priced = F.col("known") & F.col(PRICE).isNotNull() & F.col(COST).isNotNull()

    def total(amount: str) -> Column:
        return F.coalesce(F.sum(F.when(priced, F.col(amount))), F.lit(0)).cast("bigint")

    report = valued.groupBy(F.substring("tss", 1, 10).alias("day"), F.when(F.col("known"), F.col("category_id")).alias("category_id")).agg(
        F.count("*").alias("sales"), F.count_if(~priced).alias("unpriced_sales"), total(PRICE).alias("revenue"), total(COST).alias("cost"))
    return report.withColumn("margin", F.col("revenue") - F.col("cost"))


# The report's expected result, stated as DuckDB SQL.
DAILY_MARGIN_SQL = f"""{_sql.CLICK_EVENTS_CTE}, {_sql.CHANGE_ROWS_CTE}, _sales AS (
  SELECT orderId, grouponId, min(ts) AS ts, min(tss) AS tss FROM click_events
  WHERE eventType = 'pay' AND ts IS NOT NULL AND orderId <> 0 GROUP BY ALL
), _offers AS (
  SELECT {_sql.product_columns()}, op, es, log_partition, log_offset, pos FROM change_rows WHERE table_name = 'groupon_merchandise'
), _valued AS (
  SELECT s.*, o.op IS NOT NULL AND o.op <> 'DELETE' AS known, o.category_id, o.{PRICE} AS price, o.{COST} AS cost
  FROM _sales s LEFT JOIN _offers o ON o.groupon_id = s.grouponId AND o.es <= s.ts
  QUALIFY row_number() OVER (PARTITION BY s.orderId, s.grouponId ORDER BY o.es DESC NULLS LAST, o.log_partition DESC, o.log_offset DESC, o.pos DESC) = 1
), _priced AS (SELECT *, known AND price IS NOT NULL AND cost IS NOT NULL AS priced FROM _valued)
SELECT substr(tss, 1, 10) AS day, CASE WHEN known THEN category_id END AS category_id, count(*) AS sales, count(*) FILTER (WHERE NOT priced) AS unpriced_sales,
       CAST(coalesce(sum(price) FILTER (WHERE priced), 0) AS BIGINT) AS revenue, CAST(coalesce(sum(cost) FILTER (WHERE priced), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(price - cost) FILTER (WHERE priced), 0) AS BIGINT) AS margin
FROM _priced GROUP BY ALL"""
