"""Customers with everything they hold: totals by profile, and one document per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.ordering import grouped_running_total
from ledgerlake.plans.identity import latest_values

PROFILE = ["department", "occupation", "status"]
OTHER = "autre"
#: Accounts that one customer document holds at most; a customer with more has several parts.
ACCOUNTS_PER_DOCUMENT = 100


def balances_by_profile(bridge: DataFrame, master: DataFrame, fact_balance: DataFrame) -> DataFrame:
    """Customers, accounts and latest balances for every combination of profile columns, subtotals included.

    A null column stands for all its values. An account counts once in every row that
    one of its holders belongs to, however many of them do: accounts are reduced to one
    row per combination first, on all levels in one pass, and only then added up.
    """
    levels = [[c for k, c in enumerate(PROFILE) if mask >> k & 1] for mask in range(1 << len(PROFILE))]
    profiles = master.select("customer_id", *PROFILE)
    customers = bridge.select("customer_id").distinct().join(profiles, "customer_id", "left").fillna(OTHER, PROFILE)
    accounts = (
        bridge.select("account_id", "customer_id").distinct().join(customers, "customer_id").join(latest_values(fact_balance), "account_id", "left")
        .groupingSets([["account_id", *level] for level in levels], "account_id", *PROFILE)
        .agg(F.max("securities_value").alias("securities_value"), F.max("cash_value").alias("cash_value"))
        .groupBy(*PROFILE).agg(
            F.count("*").alias("account_count"), F.sum("securities_value").alias("securities"), F.sum("cash_value").alias("cash")
        )
    )
    counted = customers.cube(*PROFILE).agg(F.count("*").alias("customer_count")).where("customer_count > 0")
    # Both have one row per combination; grouping them once more matches null with null.
    return counted.unionByName(accounts, allowMissingColumns=True).groupBy(*PROFILE).agg(
        F.max("customer_count").alias("customer_count"), F.max("account_count").alias("account_count"),
        F.max("securities").cast(C.MONEY_SUM).alias("securities_balance"), F.max("cash").cast(C.MONEY_SUM).alias("cash_balance"),
    )


def customer_documents(bridge: DataFrame, master: DataFrame, fact_balance: DataFrame) -> DataFrame:
    """One nested document per customer and hundred accounts, with roles and latest balances.

    Accounts are numbered in one ordering of all links, so a customer who holds very
    many is spread over tasks like any others.
    """
    held = bridge.groupBy("customer_id", "account_id").agg(F.array_sort(F.collect_set("role")).alias("roles"))
    numbered = grouped_running_total(held, "customer_id", [F.col("account_id").asc()], out="_before")
    accounts = numbered.join(latest_values(fact_balance), "account_id", "left").select(
        "customer_id", (F.floor(F.col("_before") / ACCOUNTS_PER_DOCUMENT) + 1).cast("int").alias("part"),
        F.struct("account_id", "roles", "valued_on", "securities_value", "cash_value").alias("account"),
    )
    documents = accounts.groupBy("customer_id", "part").agg(F.array_sort(F.collect_list("account")).alias("accounts"))
    return documents.join(master.select("customer_id", "full_name"), "customer_id", "left").select(
        "customer_id", "part", "full_name", F.size("accounts").alias("account_count"), "accounts"
    )


def unfold_documents(documents: DataFrame) -> DataFrame:
    """The links between accounts and customers that the documents were built from."""
    accounts = documents.select("customer_id", F.explode("accounts").alias("account"))
    return accounts.select("account.account_id", "customer_id", F.explode("account.roles").alias("role"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the tables bridge, master and valuations; the tests compare the report with it.

BALANCES_BY_PROFILE_SQL = """
WITH holders AS (
  SELECT DISTINCT b.account_id, b.customer_id, coalesce(m.department, 'autre') AS department,
         coalesce(m.occupation, 'autre') AS occupation, coalesce(m.status, 'autre') AS status
  FROM bridge b LEFT JOIN master m ON b.customer_id = m.customer_id
),
levels AS (
  SELECT department, occupation, status, account_id, count(DISTINCT customer_id) AS n FROM holders
  GROUP BY GROUPING SETS (
    (account_id), (account_id, department), (account_id, occupation), (account_id, status),
    (account_id, department, occupation), (account_id, department, status), (account_id, occupation, status),
    (account_id, department, occupation, status))
),
customers AS (
  SELECT department, occupation, status, count(DISTINCT customer_id) AS customer_count
  FROM holders GROUP BY CUBE (department, occupation, status)
)
SELECT c.department, c.occupation, c.status, any_value(c.customer_count), count(*) AS account_count,
       sum(v.securities_value) AS securities_balance, sum(v.cash_value) AS cash_balance
FROM levels l LEFT JOIN valuations v ON l.account_id = v.account_id
JOIN customers c ON l.department IS NOT DISTINCT FROM c.department
  AND l.occupation IS NOT DISTINCT FROM c.occupation AND l.status IS NOT DISTINCT FROM c.status
GROUP BY 1, 2, 3"""
