"""Reporting queries over the warehouse tables.

Facts are aggregated per account (and period) before they meet the bridge, so
the join is at account grain whatever the number of operations per account,
and bridge multiplicities are applied as weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.relational import (
    attribute_to_customers,
    profile_columns,
    restrict_to_keys,
    top_rows,
)
from ledgerlake.plans import customers as CU
from ledgerlake.plans import warehouse as W

PROFILE_FEATURES = [
    "securities_balance", "cash_balance", "interaction_count", "tenure_years", "product_count",
    "pledge_months", "transaction_count", "monthly_transactions", "age",
]
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _weighted_sum(c: str, dtype: str | None = None) -> F.Column:
    links = F.col("_links")
    if dtype and dtype.startswith("decimal"):
        links = links.cast("decimal(20,0)")
    expr = F.sum(F.col(c) * links)
    return expr.cast(dtype) if dtype else expr


def customer_monthly_operations(bridge: DataFrame, fact_transaction: DataFrame) -> DataFrame:
    """Per customer and month: booked operations and their gross amount."""
    per_account = (
        fact_transaction.withColumn("month", F.substring("date_key", 1, 6))
        .groupBy("account_id", "month")
        .agg(F.count(F.lit(1)).alias("_ops"), F.sum("gross_amount").alias("_gross"))
    )
    return (
        attribute_to_customers(per_account, bridge)
        .groupBy("customer_id", "month")
        .agg(
            _weighted_sum("_ops", "bigint").alias("operations"),
            _weighted_sum("_gross", C.MONEY_SUM).alias("gross_amount"),
        )
    )


def customer_monthly_balances(bridge: DataFrame, fact_balance: DataFrame) -> DataFrame:
    """Per customer and valuation day: accounts valued and total securities and cash."""
    per_account = (
        fact_balance.filter(C.is_day_key("date_key"))
        .groupBy("account_id", "date_key")
        .agg(F.sum("securities_value").alias("_sec"), F.sum("cash_value").alias("_cash"))
    )
    return (
        attribute_to_customers(per_account, bridge)
        .groupBy("customer_id", "date_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            _weighted_sum("_sec", C.MONEY_SUM).alias("securities_value"),
            _weighted_sum("_cash", C.MONEY_SUM).alias("cash_value"),
        )
    )


def _instrument_customers(fact_transaction: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct (instrument, customer) pairs through the traded accounts."""
    traded = fact_transaction.select("instrument_id", "account_id").distinct()
    holders = bridge.select("account_id", "customer_id").distinct()
    return traded.join(holders, "account_id").select("instrument_id", "customer_id").distinct()


def instrument_activity(fact_transaction: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per instrument: trades, distinct trading customers, total quantity and gross amount."""
    trades = fact_transaction.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross_amount").cast(C.MONEY_SUM).alias("gross_amount"),
    )
    customers = _instrument_customers(fact_transaction, bridge).groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return trades.join(customers, "instrument_id", "left").select(
        "instrument_id",
        "trades",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "quantity",
        "gross_amount",
    )


def approx_customers_per_instrument(fact_transaction: DataFrame, bridge: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct trading customers per instrument estimated with HyperLogLog++ sketches.

    Sketches merge map-side, so no exact distinct set per instrument is ever shuffled.
    """
    traded = fact_transaction.select("instrument_id", "account_id").distinct()
    holders = bridge.select("account_id", "customer_id").distinct()
    return (
        traded.join(holders, "account_id", "left")
        .groupBy("instrument_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))
    )


def top_traded_instruments(fact_transaction: DataFrame, dim_instrument: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most traded known instruments, ties by id, with their catalogue name."""
    trades = (
        fact_transaction.filter(F.col("instrument_id") != F.lit(W.UNKNOWN_INSTRUMENT_ID))
        .groupBy("instrument_id")
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    top = top_rows(trades, [F.col("trades").desc(), F.col("instrument_id").asc()], k)
    names = dim_instrument.groupBy("instrument_id").agg(F.min("instrument_name").alias("instrument_name"))
    return top.join(names, "instrument_id", "left").select(
        "position", "instrument_id", "trades", "instrument_name"
    )


def product_month_summary(fact_account_month: DataFrame) -> DataFrame:
    """Per product and month: distinct accounts, open and pledged account-months, rows."""
    return (
        fact_account_month.filter(F.col("product_code").isNotNull())
        .groupBy("product_code", "date_key")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.sum("is_open").cast("bigint").alias("open_rows"),
            F.sum("is_pledged").cast("bigint").alias("pledged_rows"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def interaction_monthly_volume(fact_interaction: DataFrame) -> DataFrame:
    """Per activity code and month (null for undated rows): interactions and distinct customers."""
    month = F.when(C.is_day_key("date_key"), F.substring("date_key", 1, 6))
    return (
        fact_interaction.withColumn("month", month)
        .groupBy("activity_code", "month")
        .agg(F.count(F.lit(1)).alias("interactions"), F.count_distinct("customer_id").alias("customers"))
    )


def shared_account_holders(bridge: DataFrame) -> DataFrame:
    """Accounts linked to two or more customers, with holder count, links and sorted roles.

    The role set per account is bounded by the handful of role values.
    """
    return (
        bridge.groupBy("account_id")
        .agg(
            F.count_distinct("customer_id").alias("holders"),
            F.count(F.lit(1)).alias("links"),
            F.array_sort(F.collect_set("role")).alias("roles"),
        )
        .filter(F.col("holders") >= 2)
    )


def customers_with_accounts(dim_customer: DataFrame, bridge: DataFrame) -> DataFrame:
    """Customer dimension rows of customers linked to at least one account (semi-join)."""
    return restrict_to_keys(dim_customer, bridge, "customer_id")


def approx_balance_quantiles(balances: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of customer cash and securities balances (rank error ~ n / accuracy)."""
    qs = [float(q) for q in quantiles]
    measures = ["cash_balance", "securities_balance"]
    wide = balances.agg(
        *[F.percentile_approx(F.col(m).cast("double"), qs, accuracy).alias(m) for m in measures]
    )
    rows = [
        F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q"), F.col(m)[i].alias("value"))
        for m in measures
        for i, q in enumerate(qs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def customer_activity_recency(bridge: DataFrame, fact_transaction: DataFrame, *, as_of_year: int) -> DataFrame:
    """Per customer: last operation day up to the year's end, days since it, and the number
    and absolute gross volume of operations in the as-of year (through every bridge row).

    A recency, frequency and volume profile for churn monitoring; operations without a
    valid day or after the as-of year are left out.
    """
    year_end = f"{int(as_of_year)}1231"
    year_start = f"{int(as_of_year)}0101"
    dated = fact_transaction.filter(C.is_day_key("date_key") & (F.col("date_key") <= F.lit(year_end)))
    in_year = F.col("date_key") >= F.lit(year_start)
    per_account = dated.groupBy("account_id").agg(
        F.max("date_key").alias("_last"),
        F.count(F.when(in_year, F.lit(1))).alias("_ops"),
        F.sum(F.when(in_year, F.abs("gross_amount"))).alias("_volume"),
    )
    day = F.to_date(F.lit(f"{int(as_of_year)}-12-31"))
    return (
        attribute_to_customers(per_account, bridge)
        .groupBy("customer_id")
        .agg(
            F.max("_last").alias("last_operation_key"),
            _weighted_sum("_ops", "bigint").alias("operations_in_year"),
            _weighted_sum("_volume", C.MONEY_SUM).alias("volume_in_year"),
        )
        .withColumn(
            "recency_days",
            F.datediff(day, F.try_to_timestamp("last_operation_key", F.lit("yyyyMMdd")).cast("date")),
        )
        .select("customer_id", "last_operation_key", "recency_days", "operations_in_year", "volume_in_year")
    )


def dormant_accounts(accounts: DataFrame, bridge: DataFrame, fact_transaction: DataFrame,
                     fact_balance: DataFrame, *, as_of_year: int) -> DataFrame:
    """Open accounts with no dated operation in the as-of year (or none at all).

    Per account: the last operation day (null if never), the latest valuation summed
    over its tied rows (null if never valued) and the number of distinct holders.
    Banks must track such inactive accounts; all parts are account-grain aggregates
    joined on account_id.
    """
    year_start = f"{int(as_of_year)}0101"
    year_end = f"{int(as_of_year)}1231"
    open_accounts = (
        accounts.filter(F.col("is_open") == F.lit("1")).select(F.col("account_code").alias("account_id")).distinct()
    )
    last_op = (
        fact_transaction.filter(C.is_day_key("date_key") & (F.col("date_key") <= F.lit(year_end)))
        .groupBy("account_id")
        .agg(F.max("date_key").alias("last_operation_key"))
    )
    valued = CU.latest_balances(fact_balance).groupBy("account_id").agg(
        F.sum("securities_value").cast(C.MONEY_SUM).alias("securities_value"),
        F.sum("cash_value").cast(C.MONEY_SUM).alias("cash_value"),
    )
    holders = bridge.groupBy("account_id").agg(F.count_distinct("customer_id").alias("holders"))
    return (
        open_accounts.join(last_op, "account_id", "left")
        .filter(F.col("last_operation_key").isNull() | (F.col("last_operation_key") < F.lit(year_start)))
        .join(valued, "account_id", "left")
        .join(holders, "account_id", "left")
        .select(
            "account_id", "last_operation_key", "securities_value", "cash_value",
            F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"),
        )
    )


def customer_profile_stats(record: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each record feature."""
    return profile_columns(record, PROFILE_FEATURES)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over views named after the feeds; the tests compare the builders with it.

CUSTOMER_MONTHLY_OPERATIONS_SQL = "WITH " + ",".join([W.BRIDGE_CTE_SQL, W.FACT_TRANSACTION_CTE_SQL]) + """
SELECT b.customer_id, substr(t.date_key, 1, 6) AS month, count(*)::BIGINT AS operations,
       sum(t.gross_amount)::DECIMAL(28,2) AS gross_amount
FROM fact_transaction t JOIN bridge b ON t.account_id = b.account_id
GROUP BY 1, 2"""

CUSTOMER_MONTHLY_BALANCES_SQL = "WITH " + ",".join([W.BRIDGE_CTE_SQL, W.FACT_BALANCE_CTE_SQL]) + """
SELECT b.customer_id, f.date_key, count(DISTINCT f.account_id)::BIGINT AS accounts,
       sum(f.securities_value)::DECIMAL(28,2) AS securities_value,
       sum(f.cash_value)::DECIMAL(28,2) AS cash_value
FROM fact_balance f JOIN bridge b ON f.account_id = b.account_id
WHERE regexp_full_match(f.date_key, '[0-9]{8}')
GROUP BY 1, 2"""

INSTRUMENT_ACTIVITY_SQL = "WITH " + ",".join([W.BRIDGE_CTE_SQL, W.FACT_TRANSACTION_CTE_SQL]) + """,
cust AS (
  SELECT t.instrument_id, count(DISTINCT b.customer_id) AS customers
  FROM (SELECT DISTINCT instrument_id, account_id FROM fact_transaction) t
  JOIN bridge b ON t.account_id = b.account_id GROUP BY 1
)
SELECT t.instrument_id, count(*)::BIGINT AS trades, coalesce(max(c.customers), 0)::BIGINT AS customers,
       sum(t.quantity) AS quantity, sum(t.gross_amount)::DECIMAL(28,2) AS gross_amount
FROM fact_transaction t LEFT JOIN cust c ON t.instrument_id = c.instrument_id
GROUP BY 1"""

TOP_TRADED_INSTRUMENTS_SQL = "WITH " + W.FACT_TRANSACTION_CTE_SQL + """,
dim AS (""" + W.DIM_INSTRUMENT_SQL + """),
top AS (
  SELECT instrument_id, count(*)::BIGINT AS trades FROM fact_transaction
  WHERE instrument_id <> 'UNCONNU' GROUP BY 1 ORDER BY trades DESC, instrument_id LIMIT 20
)
SELECT (row_number() OVER (ORDER BY t.trades DESC, t.instrument_id))::INTEGER AS position,
       t.instrument_id, t.trades,
       (SELECT min(d.instrument_name) FROM dim d WHERE d.instrument_id = t.instrument_id) AS instrument_name
FROM top t"""

PRODUCT_MONTH_SUMMARY_SQL = "WITH " + W.FACT_ACCOUNT_MONTH_CTE_SQL + """
SELECT product_code, date_key, count(DISTINCT account_id)::BIGINT AS accounts,
       sum(is_open)::BIGINT AS open_rows, sum(is_pledged)::BIGINT AS pledged_rows, count(*)::BIGINT AS rows
FROM fact_account_month WHERE product_code IS NOT NULL GROUP BY 1, 2"""

INTERACTION_MONTHLY_VOLUME_SQL = "WITH " + W.FACT_INTERACTION_CTE_SQL + """
SELECT activity_code,
       CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN substr(date_key, 1, 6) END AS month,
       count(*)::BIGINT AS interactions, count(DISTINCT customer_id)::BIGINT AS customers
FROM fact_interaction GROUP BY 1, 2"""

SHARED_ACCOUNT_HOLDERS_SQL = "WITH " + W.BRIDGE_CTE_SQL + """
SELECT account_id, count(DISTINCT customer_id)::BIGINT AS holders, count(*)::BIGINT AS links,
       list_sort(list(DISTINCT role)) AS roles
FROM bridge GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2"""

CUSTOMERS_WITH_ACCOUNTS_SQL = "WITH " + ",".join([W.BRIDGE_CTE_SQL, W.dim_customer_sql(2020)]) + """
SELECT * FROM dim_customer WHERE customer_id IN (SELECT customer_id FROM bridge)"""

_PROFILE_RECORD = "WITH " + CU.record_ctes_sql(2020)

CUSTOMER_PROFILE_STATS_SQL = _PROFILE_RECORD + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS feature, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM record"""
    for c in PROFILE_FEATURES
)

CUSTOMER_ACTIVITY_RECENCY_SQL = "WITH " + ",".join([W.BRIDGE_CTE_SQL, W.FACT_TRANSACTION_CTE_SQL]) + """
SELECT b.customer_id, max(t.date_key) AS last_operation_key,
       (DATE '2020-12-31' - strptime(max(t.date_key), '%Y%m%d')::DATE)::INTEGER AS recency_days,
       count(*) FILTER (WHERE t.date_key >= '20200101')::BIGINT AS operations_in_year,
       sum(abs(t.gross_amount)) FILTER (WHERE t.date_key >= '20200101')::DECIMAL(28,2) AS volume_in_year
FROM fact_transaction t JOIN bridge b ON t.account_id = b.account_id
WHERE regexp_full_match(t.date_key, '[0-9]{8}') AND t.date_key <= '20201231'
GROUP BY 1"""

DORMANT_ACCOUNTS_SQL = "WITH " + ",".join(
    [W.BRIDGE_CTE_SQL, W.FACT_TRANSACTION_CTE_SQL, W.FACT_BALANCE_CTE_SQL, CU.LATEST_BALANCE_CTE_SQL]
) + """,
open_accounts AS (SELECT DISTINCT account_code AS account_id FROM accounts WHERE is_open = '1'),
last_op AS (
  SELECT account_id, max(date_key) AS last_operation_key FROM fact_transaction
  WHERE regexp_full_match(date_key, '[0-9]{8}') AND date_key <= '20201231' GROUP BY 1
),
valued AS (
  SELECT account_id, sum(securities_value)::DECIMAL(28,2) AS securities_value,
         sum(cash_value)::DECIMAL(28,2) AS cash_value
  FROM latest_balance GROUP BY 1
),
holders AS (SELECT account_id, count(DISTINCT customer_id) AS holders FROM bridge GROUP BY 1)
SELECT o.account_id, l.last_operation_key, v.securities_value, v.cash_value,
       coalesce(h.holders, 0)::BIGINT AS holders
FROM open_accounts o
LEFT JOIN last_op l ON o.account_id = l.account_id
LEFT JOIN valued v ON o.account_id = v.account_id
LEFT JOIN holders h ON o.account_id = h.account_id
WHERE l.last_operation_key IS NULL OR l.last_operation_key < '20200101'"""
