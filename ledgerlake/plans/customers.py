"""Customer features, labels and the customer record.

Money facts live on accounts and reach customers only through the bridge.
Every feature is first aggregated per account (map-side partial aggregation,
so an account with millions of operations costs one row) and then spread to
the account's holders, weighted by the number of bridge rows: two roles on
one account count twice and joint holders each get the full amount, exactly
as a row-level join would, without materialising the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.relational import attribute_to_customers, join_on_key
from ledgerlake.operators.snapshots import earliest_snapshot, latest_snapshot
from ledgerlake.plans import warehouse as W

CHURN_THRESHOLD = 100

RECORD_COLUMNS = [
    *W.DIM_CUSTOMER_COLUMNS,
    "securities_balance", "cash_balance", "interaction_count", "transaction_count",
    "tenure_years", "product_count", "pledge_months", "monthly_transactions",
    "credit_label", "churn_label",
]


def _weighted(c: str) -> F.Column:
    return F.col(c) * F.col("_links")


def latest_balances(fact_balance: DataFrame) -> DataFrame:
    """Valuation rows at each account's latest valid day (ties kept)."""
    return latest_snapshot(fact_balance, "account_id", "date_key")


def customer_current_balances(accounts: DataFrame, bridge: DataFrame, fact_balance: DataFrame) -> DataFrame:
    """Per customer: open flags, securities and cash summed over the latest valuations.

    An account row, a valuation row and a bridge row of the same account form one
    joined row; the per-account products below count those combinations.
    """
    acc = (
        accounts.select(F.col("account_code").alias("account_id"), F.col("is_open").try_cast("int").alias("is_open"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_acc_rows"), F.sum("is_open").alias("_open"))
    )
    bal = (
        latest_balances(fact_balance)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("_bal_rows"),
            F.sum("securities_value").alias("_sec"),
            F.sum("cash_value").alias("_cash"),
        )
    )
    per_account = acc.join(bal, "account_id")
    held = attribute_to_customers(per_account, bridge)
    return held.groupBy("customer_id").agg(
        F.sum(F.col("_open") * F.col("_bal_rows") * F.col("_links")).cast("bigint").alias("open_count"),
        F.sum(F.col("_sec") * (F.col("_acc_rows") * F.col("_links")).cast("decimal(20,0)"))
        .cast(C.MONEY_SUM).alias("securities_balance"),
        F.sum(F.col("_cash") * (F.col("_acc_rows") * F.col("_links")).cast("decimal(20,0)"))
        .cast(C.MONEY_SUM).alias("cash_balance"),
    )


def customer_pledges(bridge: DataFrame, fact_account_month: DataFrame) -> DataFrame:
    """Pledged account-months over all months of all accounts of each customer."""
    per_account = fact_account_month.groupBy("account_id").agg(F.sum("is_pledged").alias("_pledged"))
    return (
        attribute_to_customers(per_account, bridge)
        .groupBy("customer_id")
        .agg(F.sum(_weighted("_pledged")).cast("bigint").alias("pledge_months"))
    )


def customer_tenure(bridge: DataFrame, fact_account_month: DataFrame, *, as_of_year: int) -> DataFrame:
    """Years since each customer's oldest account first appeared, and first-month account rows."""
    first = earliest_snapshot(fact_account_month, "account_id", "date_key")
    per_account = first.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_first_rows"),
        F.max(C.years_since("date_key", as_of_year)).alias("_years"),
    )
    return (
        attribute_to_customers(per_account, bridge)
        .groupBy("customer_id")
        .agg(
            F.max("_years").cast("int").alias("tenure_years"),
            F.sum(_weighted("_first_rows")).cast("bigint").alias("product_count"),
        )
    )


def customer_transactions(bridge: DataFrame, fact_transaction: DataFrame) -> DataFrame:
    """Booked operations with a quantity, counted once per bridge row of their account."""
    per_account = (
        fact_transaction.filter(F.col("quantity").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_ops"))
    )
    return (
        attribute_to_customers(per_account, bridge)
        .groupBy("customer_id")
        .agg(F.sum(_weighted("_ops")).cast("bigint").alias("transaction_count"))
    )


def customer_interactions(fact_interaction: DataFrame) -> DataFrame:
    """Logged interactions of every type per customer, repeats and undated rows included."""
    return fact_interaction.groupBy("customer_id").agg(F.count(F.lit(1)).alias("interaction_count"))


def credit_labels(parties: DataFrame) -> DataFrame:
    """Per parties row: capacity code ``01`` gives 0, ``02`` gives 1, anything else null.

    This recodes the complex-product capacity of MiFID II; it is not a lending outcome.
    """
    code = F.col("capacity_code")
    return parties.select(
        F.col("customer_code").alias("customer_id"),
        F.when(code == "01", 0).when(code == "02", 1).cast("int").alias("credit_label"),
    )


def churn_label(securities: str = "securities_balance", cash: str = "cash_balance",
                open_count: str = "open_count", threshold: int = CHURN_THRESHOLD) -> F.Column:
    """1 when both balances lie strictly inside the threshold and no account is open, 0 when
    some account is open; null otherwise (either balance outside, or unknown)."""
    def inside(c: str) -> F.Column:
        return (F.col(c) > -threshold) & (F.col(c) < threshold)

    near_empty = inside(securities) & inside(cash)
    return (
        F.when(near_empty & (F.col(open_count) == 0), 1)
        .when(near_empty & F.col(open_count).isNotNull(), 0)
        .cast("int")
    )


def churn_labels(balances: DataFrame) -> DataFrame:
    """Churn label per customer from the current balances."""
    return balances.select("customer_id", churn_label().alias("churn_label"))


def customer_record(
    *,
    contacts: DataFrame,
    party_names: DataFrame,
    parties: DataFrame,
    party_accounts: DataFrame,
    accounts: DataFrame,
    account_history: DataFrame,
    positions: DataFrame,
    operations: DataFrame,
    interactions: DataFrame,
    as_of_year: int,
) -> DataFrame:
    """One wide feature row per customer with the credit and churn labels.

    Every part is inner-joined: a customer lacking balances, interactions,
    transactions, tenure, pledges or a parties row is absent. Repeated
    dimension or parties rows multiply.
    """
    return record_from_tables(
        dim_customer=W.dim_customer(contacts, party_names, parties, as_of_year=as_of_year),
        bridge=W.bridge_customer_account(party_accounts),
        fact_account_month=W.fact_account_month(account_history),
        fact_balance=W.fact_balance(positions),
        fact_transaction=W.fact_transaction(operations),
        fact_interaction=W.fact_interaction(interactions, contacts),
        accounts=accounts,
        parties=parties,
        as_of_year=as_of_year,
    )


def account_features(
    accounts: DataFrame,
    fact_balance: DataFrame,
    fact_account_month: DataFrame,
    fact_transaction: DataFrame,
    *,
    as_of_year: int,
) -> DataFrame:
    """Every account-level input of the record, one row per account.

    Each part is an aggregate hash-partitioned on account_id, so the outer joins
    between them move no data. Columns are null where the account lacks that part.
    The first month comes from a two-level aggregation (per account and month, then
    per account) instead of a window, so no account's history is sorted in one task.
    """
    acc = (
        accounts.select(F.col("account_code").alias("account_id"), F.col("is_open").try_cast("int").alias("is_open"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_acc_rows"), F.sum("is_open").alias("_open"))
    )
    bal = (
        latest_balances(fact_balance)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("_bal_rows"),
            F.sum("securities_value").alias("_sec"),
            F.sum("cash_value").alias("_cash"),
        )
    )
    balance_part = acc.join(bal, "account_id").select(
        "account_id",
        (F.col("_open") * F.col("_bal_rows")).alias("_open_w"),
        (F.col("_sec") * F.col("_acc_rows").cast("decimal(20,0)")).alias("_sec_w"),
        (F.col("_cash") * F.col("_acc_rows").cast("decimal(20,0)")).alias("_cash_w"),
        F.lit(1).alias("_has_balance"),
    )
    month_part = (
        fact_account_month.groupBy("account_id", "date_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("is_pledged").alias("_p"))
        .groupBy("account_id")
        .agg(
            F.min("date_key").alias("_first_key"),
            F.min_by("_n", "date_key").alias("_first_rows"),
            F.sum("_p").alias("_pledged"),
        )
        .select("account_id", "_first_rows", "_pledged", C.years_since("_first_key", as_of_year).alias("_years"))
    )
    ops_part = (
        fact_transaction.filter(F.col("quantity").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_ops"))
    )
    return balance_part.join(month_part, "account_id", "full").join(ops_part, "account_id", "full")


def customer_features(account_part: DataFrame, bridge: DataFrame) -> DataFrame:
    """Balances, pledges, tenure and transactions per customer from one bridge join.

    ``_has_*`` flags tell whether the customer had any joined row for that part, which
    is what an inner join of that part alone would require.
    """
    held = attribute_to_customers(account_part, bridge)
    links = F.col("_links")
    dec_links = links.cast("decimal(20,0)")
    return held.groupBy("customer_id").agg(
        F.sum(F.col("_open_w") * links).cast("bigint").alias("open_count"),
        F.sum(F.col("_sec_w") * dec_links).cast(C.MONEY_SUM).alias("securities_balance"),
        F.sum(F.col("_cash_w") * dec_links).cast(C.MONEY_SUM).alias("cash_balance"),
        F.max("_has_balance").isNotNull().alias("_has_balance"),
        F.sum(F.col("_pledged") * links).cast("bigint").alias("pledge_months"),
        F.max("_years").cast("int").alias("tenure_years"),
        F.sum(F.col("_first_rows") * links).cast("bigint").alias("product_count"),
        (F.count("_first_rows") > 0).alias("_has_months"),
        F.sum(F.col("_ops") * links).cast("bigint").alias("transaction_count"),
        (F.count("_ops") > 0).alias("_has_ops"),
    )


def record_from_tables(
    *,
    dim_customer: DataFrame,
    bridge: DataFrame,
    fact_account_month: DataFrame,
    fact_balance: DataFrame,
    fact_transaction: DataFrame,
    fact_interaction: DataFrame,
    accounts: DataFrame,
    parties: DataFrame,
    as_of_year: int,
) -> DataFrame:
    """The customer record from warehouse tables plus the accounts and parties feeds.

    Account-level parts meet the bridge once and are grouped per customer once; the
    customer-grain parts are then joined on customer_id.
    """
    per_account = account_features(accounts, fact_balance, fact_account_month, fact_transaction,
                                   as_of_year=as_of_year)
    features = (
        customer_features(per_account, bridge)
        .filter(F.col("_has_balance") & F.col("_has_months") & F.col("_has_ops"))
        .drop("_has_balance", "_has_months", "_has_ops")
    )
    parts = [features, dim_customer, customer_interactions(fact_interaction), credit_labels(parties)]
    return assemble_record(join_on_key(parts, "customer_id"))


def assemble_record(joined: DataFrame) -> DataFrame:
    """Derive the rate, default the department, apply the record filters and the churn label."""
    rec = joined.withColumns(
        {
            "monthly_transactions": C.monthly_rate("transaction_count", "tenure_years"),
            "department": F.when(F.col("department") == F.lit(C.NULL_TOKEN), F.lit("autre")).otherwise(
                F.col("department")
            ),
            "churn_label": churn_label(),
        }
    )
    rec = rec.filter(
        C.is_present("customer_id")
        & C.is_present("status")
        & C.is_present("full_name")
        & F.col("securities_balance").isNotNull()
        & F.col("cash_balance").isNotNull()
        & F.col("monthly_transactions").isNotNull()
    )
    return rec.select(*RECORD_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over views named after the feeds; the tests compare the builders with it.

LATEST_BALANCE_CTE_SQL = """
fb_ranked AS (
  SELECT *, rank() OVER (PARTITION BY account_id ORDER BY
           CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN '1' || date_key
                ELSE '0' END DESC) AS rk
  FROM fact_balance
),
latest_balance AS (SELECT account_id, securities_value, cash_value, date_key FROM fb_ranked WHERE rk = 1)"""

CURRENT_BALANCES_CTE_SQL = """
current_balances AS (
  SELECT b.customer_id,
         sum(TRY_CAST(a.is_open AS INTEGER))::BIGINT AS open_count,
         sum(l.securities_value)::DECIMAL(28,2) AS securities_balance,
         sum(l.cash_value)::DECIMAL(28,2) AS cash_balance
  FROM accounts a
  JOIN bridge b ON a.account_code = b.account_id
  JOIN latest_balance l ON a.account_code = l.account_id
  GROUP BY b.customer_id
)"""

CUSTOMER_FEATURES_CTE_SQL = """
pledges AS (
  SELECT b.customer_id, sum(m.is_pledged)::BIGINT AS pledge_months
  FROM bridge b JOIN fact_account_month m ON b.account_id = m.account_id
  GROUP BY b.customer_id
),
first_month AS (
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY account_id ORDER BY date_key) AS rk FROM fact_account_month
  ) t WHERE rk = 1
),
tenure AS (
  SELECT b.customer_id,
         max(coalesce(abs(TRY_CAST(substr(f.date_key, 1, 4) AS INTEGER) - {year}), 0))::INTEGER AS tenure_years,
         count(*)::BIGINT AS product_count
  FROM first_month f JOIN bridge b ON f.account_id = b.account_id
  GROUP BY b.customer_id
),
transactions AS (
  SELECT b.customer_id, count(*)::BIGINT AS transaction_count
  FROM fact_transaction t JOIN bridge b ON t.account_id = b.account_id
  WHERE t.quantity IS NOT NULL
  GROUP BY b.customer_id
),
interaction_counts AS (
  SELECT customer_id, count(*)::BIGINT AS interaction_count FROM fact_interaction GROUP BY customer_id
),
credit AS (
  SELECT customer_code AS customer_id,
         CASE WHEN capacity_code = '01' THEN 0 WHEN capacity_code = '02' THEN 1 END::INTEGER AS credit_label
  FROM parties
)"""


def record_ctes_sql(as_of_year: int) -> str:
    """DuckDB statements defining the record and its parts, as named subqueries."""
    return ",".join(
        [
            W.BRIDGE_CTE_SQL,
            W.FACT_TRANSACTION_CTE_SQL,
            W.FACT_BALANCE_CTE_SQL,
            W.FACT_ACCOUNT_MONTH_CTE_SQL,
            W.FACT_INTERACTION_CTE_SQL,
            W.dim_customer_sql(as_of_year),
            LATEST_BALANCE_CTE_SQL,
            CURRENT_BALANCES_CTE_SQL,
            CUSTOMER_FEATURES_CTE_SQL.replace("{year}", str(int(as_of_year))),
            f"""
record AS (
  SELECT * FROM (
    SELECT d.customer_id, d.status, d.full_name,
           CASE WHEN d.department = 'NULL' THEN 'autre' ELSE d.department END AS department,
           d.age, d.birth_country, d.birth_year, d.title, d.gender, d.marital_status,
           d.occupation_group, d.occupation,
           cb.securities_balance, cb.cash_balance, i.interaction_count, t.transaction_count,
           te.tenure_years, te.product_count, p.pledge_months,
           round(t.transaction_count / nullif(12.0 * te.tenure_years, 0))::DOUBLE AS monthly_transactions,
           c.credit_label,
           CASE WHEN cb.securities_balance > -100 AND cb.securities_balance < 100
                 AND cb.cash_balance > -100 AND cb.cash_balance < 100
                THEN CASE WHEN cb.open_count = 0 THEN 1 WHEN cb.open_count IS NOT NULL THEN 0 END
           END::INTEGER AS churn_label
    FROM current_balances cb
    JOIN dim_customer d ON cb.customer_id = d.customer_id
    JOIN interaction_counts i ON cb.customer_id = i.customer_id
    JOIN transactions t ON cb.customer_id = t.customer_id
    JOIN tenure te ON cb.customer_id = te.customer_id
    JOIN pledges p ON cb.customer_id = p.customer_id
    JOIN credit c ON cb.customer_id = c.customer_id
  ) r
  WHERE customer_id IS NOT NULL AND customer_id <> 'NULL' AND status IS NOT NULL AND status <> 'NULL'
    AND full_name IS NOT NULL AND full_name <> 'NULL' AND securities_balance IS NOT NULL
    AND cash_balance IS NOT NULL AND monthly_transactions IS NOT NULL
)""",
        ]
    )


CUSTOMER_RECORD_SQL = "WITH " + record_ctes_sql(2020) + " SELECT * FROM record"

_BALANCE_CTES = ",".join([W.BRIDGE_CTE_SQL, W.FACT_BALANCE_CTE_SQL, LATEST_BALANCE_CTE_SQL, CURRENT_BALANCES_CTE_SQL])
CUSTOMER_CURRENT_BALANCES_SQL = "WITH " + _BALANCE_CTES + " SELECT * FROM current_balances"
CUSTOMER_CHURN_LABELS_SQL = (
    "WITH " + _BALANCE_CTES + """
SELECT customer_id,
       CASE WHEN securities_balance > -100 AND securities_balance < 100
             AND cash_balance > -100 AND cash_balance < 100
            THEN CASE WHEN open_count = 0 THEN 1 WHEN open_count IS NOT NULL THEN 0 END
       END::INTEGER AS churn_label
FROM current_balances"""
)
_FEATURE_CTES = ",".join(
    [
        W.BRIDGE_CTE_SQL,
        W.FACT_TRANSACTION_CTE_SQL,
        W.FACT_ACCOUNT_MONTH_CTE_SQL,
        W.FACT_INTERACTION_CTE_SQL,
        CUSTOMER_FEATURES_CTE_SQL.replace("{year}", "2020"),
    ]
)
CUSTOMER_PLEDGE_MONTHS_SQL = "WITH " + _FEATURE_CTES + " SELECT * FROM pledges"
CUSTOMER_TENURE_PRODUCTS_SQL = "WITH " + _FEATURE_CTES + " SELECT * FROM tenure"
CUSTOMER_TRANSACTION_COUNTS_SQL = "WITH " + _FEATURE_CTES + " SELECT * FROM transactions"
CUSTOMER_INTERACTION_COUNTS_SQL = "WITH " + _FEATURE_CTES + " SELECT * FROM interaction_counts"
CUSTOMER_CREDIT_LABELS_SQL = "WITH " + _FEATURE_CTES + " SELECT * FROM credit"

LATEST_BALANCES_SQL = (
    "WITH " + ",".join([W.FACT_BALANCE_CTE_SQL, LATEST_BALANCE_CTE_SQL])
    + " SELECT account_id, date_key, securities_value, cash_value FROM latest_balance"
)
