"""Owner revenue as it was known after each delivery, to settle late and restated figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.operators import horizons as H
from revcast.operators.panel import merge_version_state, parse_rows, version_contributions, versions_from_state
from revcast.plans import sql_fragments as S
from revcast.sources.extracts import Extracts


def _month(column: str):
    return F.trunc(F.to_date(column), "month")


def revenue_by_delivery(raw: DataFrame, owners: DataFrame) -> DataFrame:
    """Monthly revenue per owner after every delivery (all rows received in one month).

    A channel-day has one version for each delivery that sent it, which holds until the next one.
    So each version adds its revenue at its own delivery and takes it back at the next, and running
    sums of these few changes give the state after every delivery without building a panel for each.
    """
    parsed = parse_rows(raw.where("received_at is not null"))
    deliveries = parsed.agg(F.sort_array(F.collect_set(_month("received_at")))).scalar()  # one date per month
    state = merge_version_state(version_contributions(parsed), _month("hi.t").alias("delivered"))
    by_day = Window.partitionBy("channel_id", "datestamp").orderBy("delivered")
    versions = versions_from_state(state).withColumn("delivered", _month("latest_at")).withColumn(
        "replaced", F.lead("delivered").over(by_day)).where("resolved")

    revenue = F.coalesce(F.col("gross_revenue").cast(H.MONEY), F.lit(0).cast(H.MONEY))
    both = F.array(
        F.struct("delivered", F.lit(1).alias("days"), revenue.alias("revenue")),
        F.struct(F.col("replaced").alias("delivered"), F.lit(-1).alias("days"), (-revenue).alias("revenue")))
    changes = versions.select("owner_id", _month("datestamp").alias("revenue_month"), F.inline(both)).where(
        "delivered is not null").groupBy("owner_id", "revenue_month", "delivered").agg(
        F.sum("days").alias("days"), F.sum("revenue").alias("revenue"))

    by_owner = Window.partitionBy("owner_id", "revenue_month").orderBy("delivered")
    known = changes.select(
        "owner_id", "revenue_month", "delivered", F.lead("delivered").over(by_owner).alias("until"),
        F.sum("days").over(by_owner).alias("channel_days"), F.round(F.sum("revenue").over(by_owner), 6).alias("total"))
    stepped = known.withColumn("step", F.col("total") - F.coalesce(F.lag("total").over(by_owner), F.lit(0)))
    stepped = stepped.withColumnRenamed("delivered", "since").withColumn("deliveries", deliveries)
    holds = F.filter("deliveries", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    every = stepped.select("*", F.posexplode(holds).alias("place", "delivered"))
    change = F.when(F.col("place") == 0, F.col("step").cast("double")).otherwise(0.0)
    return every.join(owners.select("owner_id", "revenue_share"), "owner_id", "left").select(
        "owner_id", "revenue_month", "delivered", "channel_days", F.col("total").cast("double").alias("gross_revenue"),
        change.alias("change"), (change * F.col("revenue_share")).alias("owner_change"))


def owner_revenue_by_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Each content owner's monthly revenue after every delivery, with its change since the one before
    and the owner's share of that change, over all extracts."""
    ex = Extracts(spark, tables)
    return revenue_by_delivery(ex.everything(), ex.owners())


#: States the panel after every delivery in full, from all rows received until then.
OWNER_REVENUE_BY_DELIVERY_SQL = f"""WITH {S.parsed_ctes(S.ALL_RAW_SQL + " UNION ALL SELECT * FROM holdout_report_feb")},
timed AS (SELECT *, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS sent FROM parsed),
deliveries AS (SELECT DISTINCT sent AS delivered FROM timed WHERE sent IS NOT NULL),
known AS (
  SELECT DISTINCT d.delivered, t.channel_key, t.date, t.received_at, {", ".join(f"t.{c}" for c in S.PAYLOAD)}
  FROM deliveries d JOIN timed t ON t.sent <= d.delivered WHERE t.date IS NOT NULL),
latest AS (
  SELECT * FROM known
  QUALIFY received_at = max(received_at) OVER (PARTITION BY delivered, channel_key, date)),
panels AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY delivered, channel_key, date) = 1),
sums AS (
  SELECT owner_id, CAST(date_trunc('month', date) AS DATE) AS revenue_month, delivered, count(*) AS channel_days,
         round(sum(CAST(coalesce(gross_revenue, 0) AS DECIMAL(38,12))), 6) AS total
  FROM panels GROUP BY ALL),
spans AS (
  SELECT f.owner_id, f.revenue_month, d.delivered
  FROM (SELECT owner_id, revenue_month, min(delivered) AS first FROM sums GROUP BY ALL) f
  JOIN deliveries d ON d.delivered >= f.first),
filled AS (
  SELECT p.owner_id, p.revenue_month, p.delivered, coalesce(s.channel_days, 0) AS channel_days, coalesce(s.total, 0) AS total
  FROM spans p LEFT JOIN sums s ON s.owner_id IS NOT DISTINCT FROM p.owner_id
   AND s.revenue_month = p.revenue_month AND s.delivered = p.delivered),
changed AS (
  SELECT *, CAST(total - coalesce(lag(total) OVER (PARTITION BY owner_id, revenue_month ORDER BY delivered), 0) AS DOUBLE) AS change
  FROM filled)
SELECT c.owner_id, c.revenue_month, c.delivered, c.channel_days, CAST(c.total AS DOUBLE) AS gross_revenue,
       c.change, c.change * o.revenue_share AS owner_change
FROM changed c LEFT JOIN content_owner o ON o.owner_id = c.owner_id"""
