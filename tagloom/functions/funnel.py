"""Ad funnel measures: requests, bids, wins, impressions, clicks, spend and cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Predicates that classify log rows. Platform ids of 100000 and above use real-time bidding; order ids
# up to 20000 and creative ids up to 200000 are unpaid.
REQUEST = "requestmode = 1"
SHOW = "requestmode = 2 AND iseffective = 1"
CLICK = "requestmode = 3 AND iseffective = 1"
SHOW_OR_CLICK = "requestmode IN (2, 3) AND iseffective = 1"
BILLABLE = "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1"
PAID_WIN = f"{BILLABLE} AND iswin = 1 AND adorderid > 20000 AND adcreativeid > 200000"

# Keys are the published column names, spelled as report consumers expect. Values are the predicate for
# each count, the price column for each monetary sum, and the numerator and denominator for each rate.
COUNTS = {
    "orginal_req_cnt": f"{REQUEST} AND processnode >= 1",
    "valid_req_cnt": f"{REQUEST} AND processnode >= 2",
    "ad_req_cnt": f"{REQUEST} AND processnode = 3",
    "join_rtx_cnt": f"{BILLABLE} AND isbid = 1 AND adorderid != 0",
    "success_rtx_cnt": f"{BILLABLE} AND iswin = 1",
    "ad_show_cnt": SHOW,
    "ad_click_cnt": CLICK,
    "media_show_cnt": f"{SHOW} AND isbilling = 1",
    "media_click_cnt": f"{CLICK} AND isbilling = 1",
}
MONEY = {"dsp_pay_money": "winprice", "dsp_cost_money": "adpayment"}
RATES = {
    "success_rtx_rate": ("success_rtx_cnt", "join_rtx_cnt"),
    "ad_click_rate": ("media_click_cnt", "ad_click_cnt"),
}
MEASURES = (*COUNTS, *MONEY)

FUNNEL_COLUMNS = (
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adplatformproviderid",
    "adorderid",
    "adcreativeid",
    *MONEY.values(),
)


def is_finite_sql(value: str) -> str:
    """Build a SQL predicate that is false for NaN and infinite values. Spark orders NaN above infinity."""
    return f"abs({value}) < double('Infinity')"


def money_sql(price_col: str) -> str:
    """Build SQL that converts a CPM price to whole currency units per impression, as a decimal.

    Non-finite prices yield null. Magnitudes are capped at 10^25, which is still far outside the bigint range.
    """
    amount = f"{price_col} / 1000"
    clamped = f"CAST(greatest(least({amount}, 1e25), -1e25) AS DECIMAL(26))"
    return f"CASE WHEN abs({amount}) < 9.2e18 THEN floor({amount}) WHEN {is_finite_sql(price_col)} THEN {clamped} END"


def funnel_measures() -> list[Column]:
    """Return the eleven funnel aggregates over log rows. Amounts are summed as decimals to avoid overflow."""
    count_exprs = [
        f"count_if({condition}) AS {name}" for name, condition in COUNTS.items()
    ]
    zero_if_any_unpaid = f"max(if({PAID_WIN}, NULL, 0))"
    money_exprs = [
        f"coalesce(sum({money_sql(price_col)}) FILTER (WHERE {PAID_WIN}), {zero_if_any_unpaid}) AS {name}"
        for name, price_col in MONEY.items()
    ]
    return [expr(aggregate) for aggregate in count_exprs + money_exprs]


def cast_money_to_bigint(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast the monetary sums and any ``extra_cols`` to bigint. Values that overflow become null."""
    cols_to_cast = [name for name in df.columns if name in (*MONEY, *extra_cols)]
    return df.withColumns({name: col(name).try_cast("bigint") for name in cols_to_cast})


def sum_measures(*measures: str) -> list[Column]:
    """Return sum expressions that roll up pre-aggregated measures, keeping their column names."""
    return [expr(f"sum({name}) AS {name}") for name in measures]


def funnel_rates() -> list[Column]:
    """Compute the two funnel rates from the measure columns. A rate is null if its denominator is 0."""
    return [
        expr(f"try_divide({num}, {denom}) AS {name}")
        for name, (num, denom) in RATES.items()
    ]
