"""Operations beside what their account was, and was worth, at the time; and what sales brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.carry import carry_forward
from ledgerlake.operators.intervals import join_covering
from ledgerlake.operators.skew import join_groups
from ledgerlake.operators.staging import materialize
from ledgerlake.plans import warehouse as W
from ledgerlake.plans.accounts import ACCOUNT_STATE_PERIODS_SQL

STATE = ["product_code", "account_state", "is_open"]
PURCHASES, SALES = ["ACHC", "SOUS"], ["VTEC", "RACH"]
SHARES = "decimal(28,3)"


def _month_number(month: str) -> Column:
    """Months since year 0 of a ``yyyyMM`` text."""
    return F.substring(month, 1, 4).try_cast("int") * 12 + F.substring(month, 5, 2).try_cast("int")


def operation_account_state(fact_transaction: DataFrame, periods: DataFrame) -> DataFrame:
    """Every operation with the product, state and openness that its account had in its month.

    They are null where no period covers the month, or the operation has no real day.
    The months in which an account has operations are looked up first, so a busy
    account costs one row a month there.
    """
    operations = fact_transaction.withColumn("_month", F.when(C.real_day("date_key").isNotNull(), _month_number("date_key")))
    months = operations.where("_month is not null").groupBy("account_id", "_month").agg(F.count("*").alias("_rows"))
    bounds = periods.select("account_id", _month_number("valid_from").alias("_from"), _month_number("valid_to").alias("_to"), *STATE)
    states = join_covering(materialize(months), bounds, "account_id", "_month", "_from", "_to", width=12)
    states = materialize(states.select("account_id", "_month", "_rows", *STATE))
    found = join_groups(operations, states, ["account_id", "_month"], "_rows", "left")
    return found.select(*fact_transaction.columns, *STATE)


def operation_wealth_share(fact_transaction: DataFrame, fact_balance: DataFrame) -> DataFrame:
    """Every operation with its account's latest valuation of an earlier day, and its size as a share of that.

    Of several valuations on a day the greatest amounts count. All four columns are
    null without an earlier valuation, or if the operation has no real day.
    """
    values = (
        fact_balance.where(C.real_day("date_key").isNotNull()).groupBy("account_id", F.col("date_key").alias("valued_on"))
        .agg(F.max("securities_value").alias("securities_value"), F.max("cash_value").alias("cash_value"))
        .select("account_id", F.unix_date(C.real_day("valued_on")).alias("_day"), F.struct("valued_on", "securities_value", "cash_value").alias("_value"))
    )
    operations = fact_transaction.select("account_id", C.day_number("date_key").alias("_day"), F.struct(*fact_transaction.columns).alias("_operation"))
    events = operations.unionByName(values, allowMissingColumns=True)
    # On the same day operations come first, so they don't see that day's valuation.
    found = carry_forward(events, "account_id", ["_day", F.col("_value").isNotNull()], "_value", "_latest").where("_operation is not null")
    worth = F.col("securities_value") + F.col("cash_value")
    return found.select("_operation.*", "_latest.*").withColumn(
        "wealth_share", F.when(worth > 0, F.abs("gross_amount").cast("double") / worth.cast("double"))
    )


def realised_gains(fact_transaction: DataFrame) -> DataFrame:
    """Which purchases each sale closes, oldest first, what it gained and how long they were held.

    A day's purchases of an instrument in an account form one lot, its sales one sale.
    Lots lie end to end on a line of bought shares, and each sale takes the next
    stretch of it, but never more than was bought by then. Where the two kinds of
    stretches overlap, a sale closes a lot; what no lot covers has no ``bought_on``.
    The windows see days, not operations, so a busy account's stay small.
    """
    keys = ["account_id", "instrument_id"]
    sold, bought = F.col("operation_code").isin(SALES), F.col("operation_code").isin(PURCHASES)
    shares = F.round("quantity", 3).cast(SHARES)
    trades = fact_transaction.where(
        (F.col("instrument_id") != W.UNKNOWN_INSTRUMENT_ID) & C.real_day("date_key").isNotNull() & (sold | bought) & (shares > 0)
    )

    def total(which: Column) -> Column:
        amount = F.when(F.count_if(which & F.col("gross_amount").isNull()) == 0, F.sum(F.when(which, F.col("gross_amount"))).cast("double"))
        return F.struct("date_key", F.coalesce(F.sum(F.when(which, shares)), F.lit(0)).cast(SHARES).alias("shares"), amount.alias("amount"))

    line = Window.partitionBy(*keys).orderBy("date_key")
    days = trades.groupBy(*keys, "date_key").agg(total(bought).alias("lot"), total(sold).alias("sale")).withColumns(
        {"_bought": F.sum("lot.shares").over(line), "_asked": F.sum("sale.shares").over(line)}
    )
    # Shares that sales ask for beyond what was bought by then stay uncovered for good.
    missed = F.greatest(F.max(F.col("_asked") - F.col("_bought")).over(line), F.lit(0))
    days = days.withColumn("_closed", (F.col("_asked") - missed).cast(SHARES))
    days = days.withColumn("_open", F.coalesce(F.lag("_closed").over(line), F.lit(0)).cast(SHARES))

    def stretches(side: str, start: Column, end: Column) -> DataFrame:
        stretch = F.struct(end.cast(SHARES).alias("end"), f"{side}.*").alias(side)
        return days.where(start < end).select(*keys, start.cast(SHARES).alias("at"), stretch)

    lots = stretches("lot", F.col("_bought") - F.col("lot.shares"), F.col("_bought"))
    sales = stretches("sale", F.col("_open"), F.col("_closed"))
    starts = lots.unionByName(sales, allowMissingColumns=True).groupBy(*keys, "at").agg(F.max("lot").alias("lot"), F.max("sale").alias("sale"))
    along = Window.partitionBy(*keys).orderBy("at")
    pieces = starts.withColumns({side: F.last(side, ignorenulls=True).over(along) for side in ("lot", "sale")} | {"_next": F.lead("at").over(along)})
    pieces = pieces.withColumn("quantity", (F.least("_next", "lot.end", "sale.end") - F.col("at")).cast(SHARES)).where("sale is not null and quantity > 0")
    part = lambda side: F.col(f"{side}.amount") * F.col("quantity").cast("double") / F.col(f"{side}.shares").cast("double")
    closed = pieces.select(
        *keys, F.col("sale.date_key").alias("sold_on"), F.col("lot.date_key").alias("bought_on"), "quantity",
        (C.day_number("sale.date_key") - C.day_number("lot.date_key")).alias("days_held"), (part("sale") + part("lot")).alias("gain"),
    )
    uncovered = (F.col("sale.shares") - (F.col("_closed") - F.col("_open"))).cast(SHARES)
    short = days.select(*keys, F.col("date_key").alias("sold_on"), uncovered.alias("quantity")).where("quantity > 0")
    return closed.unionByName(short, allowMissingColumns=True)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over views named after the feeds; the tests compare the plans with it.

_REAL_DAY_SQL = "regexp_full_match(date_key, '[0-9]{8}') AND try_strptime(date_key, '%Y%m%d') IS NOT NULL"

OPERATION_ACCOUNT_STATE_SQL = (
    "WITH " + W.FACT_TRANSACTION_CTE_SQL + f""",
state_periods AS ({ACCOUNT_STATE_PERIODS_SQL}),
operations AS (SELECT *, CASE WHEN {_REAL_DAY_SQL} THEN substr(date_key, 1, 6) END AS month FROM fact_transaction)
SELECT o.account_id, o.operation_code, o.date_key, o.instrument_id, o.quantity, o.gross_amount,
       p.product_code, p.account_state, p.is_open
FROM operations o LEFT JOIN state_periods p
  ON o.account_id = p.account_id AND p.valid_from <= o.month AND (p.valid_to IS NULL OR o.month < p.valid_to)"""
)

OPERATION_WEALTH_SHARE_SQL = (
    "WITH " + W.FACT_TRANSACTION_CTE_SQL + "," + W.FACT_BALANCE_CTE_SQL + f""",
valuations AS (
  SELECT account_id, date_key AS valued_on, max(securities_value) AS securities_value, max(cash_value) AS cash_value
  FROM fact_balance WHERE {_REAL_DAY_SQL} GROUP BY 1, 2
),
operations AS (SELECT *, CASE WHEN {_REAL_DAY_SQL} THEN date_key END AS day FROM fact_transaction)
SELECT o.account_id, o.operation_code, o.date_key, o.instrument_id, o.quantity, o.gross_amount,
       v.valued_on, v.securities_value, v.cash_value,
       CASE WHEN v.securities_value + v.cash_value > 0
            THEN abs(o.gross_amount)::DOUBLE / (v.securities_value + v.cash_value)::DOUBLE END AS wealth_share
FROM operations o ASOF LEFT JOIN valuations v ON o.account_id = v.account_id AND o.day > v.valued_on"""
)
