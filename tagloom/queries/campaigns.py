"""Queries on the spend, reach and clicks of ad orders."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.campaigns import (
    attribute_clicks,
    reach_and_frequency,
    spend_by_day,
)
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import PAID_WIN, build_query
from tagloom.streaming.clicks import stream_click_matches


def order_spend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing totals per order and day: amount paid, amount charged, margin and cumulative charges."""
    return spend_by_day(Inputs(spark, data_dir).log)


ORDER_SPEND_BY_DAY_SQL = f"""
    SELECT *, dsp_cost_money - dsp_pay_money AS margin,
           (sum(dsp_cost_money) OVER (PARTITION BY adorderid ORDER BY event_date))::BIGINT AS cost_to_date
    FROM (SELECT adorderid, coalesce(ts, received_at)::DATE AS event_date, count(*) AS paid_wins,
                 sum(if(isfinite(winprice), floor(winprice / 1000), 0))::BIGINT AS dsp_pay_money,
                 sum(if(isfinite(adpayment), floor(adpayment / 1000), 0))::BIGINT AS dsp_cost_money
          FROM (SELECT DISTINCT * FROM ad_log) WHERE {PAID_WIN} GROUP BY ALL)"""


def order_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of identities reached at each impression frequency, per order."""
    inputs = Inputs(spark, data_dir)
    return reach_and_frequency(inputs.log, inputs.identities)


ORDER_REACH_FREQUENCY_SQL = build_query(
    """
    SELECT DISTINCT adorderid, frequency, count(*) OVER (PARTITION BY adorderid, frequency) AS identity_count,
           count(*) OVER (PARTITION BY adorderid ORDER BY frequency DESC) AS reach_at_least
    FROM (SELECT adorderid, identity_id, count(*) AS frequency FROM unique_rows
          WHERE requestmode = 2 AND iseffective = 1 AND identity_id IS NOT NULL AND adorderid != 0 GROUP BY ALL)"""
)


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the latest impression for the same order and identity in the preceding 30 minutes."""
    inputs = Inputs(spark, data_dir)
    return attribute_clicks(inputs.log, inputs.identities)


CLICK_ATTRIBUTION_SQL = build_query(
    """
    SELECT c.log_id AS click_id, c.identity_id, s.log_id AS show_id,
           (epoch_us(c.ts) - epoch_us(s.ts)) // 1000000 AS delay_seconds
    FROM (SELECT * FROM unique_rows WHERE requestmode = 3 AND iseffective = 1) c
    LEFT JOIN (SELECT * FROM unique_rows WHERE requestmode = 2 AND iseffective = 1 AND adorderid != 0) s
        ON s.identity_id = c.identity_id AND s.adorderid = c.adorderid
        AND s.ts BETWEEN c.ts - INTERVAL 30 MINUTE AND c.ts
    QUALIFY row_number() OVER (PARTITION BY c.log_id ORDER BY s.ts DESC, s.log_id DESC) = 1"""
)


def stream_show_click_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each impression in the streamed log to clicks for the same device and creative in the next 30 minutes."""
    return Inputs(spark, data_dir).result_of(stream_click_matches)


STREAM_SHOW_CLICK_MATCH_SQL = build_query(
    """
    SELECT s.log_id AS show_id, count(c.log_id) AS click_count,
           first(c.log_id ORDER BY c.ts, c.log_id) AS first_click_id
    FROM usable s LEFT JOIN (SELECT * FROM usable WHERE requestmode = 3) c
        ON c.main_id = s.main_id AND c.adcreativeid = s.adcreativeid
        AND c.ts BETWEEN s.ts AND s.ts + INTERVAL 30 MINUTE
    WHERE s.requestmode = 2 GROUP BY ALL""",
    usable="""
        SELECT DISTINCT log_id, ts, main_id, adcreativeid, requestmode FROM log_rows
        WHERE iseffective = 1 AND ts IS NOT NULL AND main_id IS NOT NULL AND adcreativeid IS NOT NULL""",
)
