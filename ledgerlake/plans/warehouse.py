"""Warehouse builders: seven dimensions, one bridge, four facts.

Each builder takes feed DataFrames and returns the table; steps follow the
order that decides which null drop removes what. Repeated rows in facts are
kept; dimensions are distinct by whole row, so their keys may repeat.

The ``*_SQL`` constants state the same tables in DuckDB SQL over views named
after the feeds; tests compare the builders with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.cleaning import drop_incomplete, require_keys
from ledgerlake.operators.relational import add_unknown_member

# Defaults written into the customer dimension for missing descriptors.
CUSTOMER_DEFAULTS = {
    "birth_country": "france",
    "birth_year": "1980",
    "title": "autre",
    "gender": "autre",
    "marital_status": "autre",
    "occupation_group": "autre",
    "occupation": "autre",
}
# The member standing for operations whose instrument is unknown.
UNKNOWN_INSTRUMENT = {
    "instrument_id": "UNCONNU",
    "category": "Autre",
    "instrument_name": "Autre Instrument",
    "issuer": "Autre Emetteur",
    "issue_country": "001",
}
PRODUCT_CODE_FOR_TOKEN = "cbcc"
PRODUCT_NAME_FOR_TOKEN = "carte bancaire Compte courant"
ACCOUNT_STATE_FOR_TOKEN = "Non defini"
UNKNOWN_INSTRUMENT_ID = "UNCONNU"

DIM_CUSTOMER_COLUMNS = [
    "customer_id", "status", "full_name", "department", "age", "birth_country", "birth_year",
    "title", "gender", "marital_status", "occupation_group", "occupation",
]


def dim_customer(contacts: DataFrame, names: DataFrame, parties: DataFrame, *, as_of_year: int) -> DataFrame:
    """Contacts joined to names and parties on the exact customer code, with age and defaults."""
    joined = (
        contacts.select("customer_code", "status")
        .join(names.select("customer_code", "full_name"), "customer_code")
        .join(parties.drop("capacity_code"), "customer_code")
    )
    out = joined.select(
        F.col("customer_code").alias("customer_id"),
        "status",
        "full_name",
        "department",
        C.age("birth_year", as_of_year).alias("age"),
        *[C.default_missing(c, d).alias(c) for c, d in CUSTOMER_DEFAULTS.items()],
    ).select(*DIM_CUSTOMER_COLUMNS)
    return drop_incomplete(out).distinct()


def dim_account(party_accounts: DataFrame) -> DataFrame:
    """Every distinct non-null account code of the ownership feed (the text ``NULL`` included)."""
    return (
        party_accounts.select(F.col("account_code").alias("account_id"))
        .filter(F.col("account_id").isNotNull())
        .distinct()
    )


def dim_date(calendar_days: DataFrame) -> DataFrame:
    """The calendar feed, unchanged."""
    return calendar_days.select(
        "date_key", "calendar_date", "year", "month", "day", "weekday", "is_business_day"
    )


def dim_instrument(instruments: DataFrame) -> DataFrame:
    """Instrument catalogue with default issuer and country, plus the unknown member."""
    out = instruments.select(
        F.col("instrument_code").alias("instrument_id"),
        "category",
        "instrument_name",
        C.default_missing("issuer", "Autre").alias("issuer"),
        C.default_missing("issue_country", "001").alias("issue_country"),
    )
    return add_unknown_member(drop_incomplete(out).distinct(), UNKNOWN_INSTRUMENT)


def dim_operation(operations: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs; a missing name becomes ``Autre``; null codes dropped."""
    return (
        operations.select(
            "operation_code", C.default_missing("operation_name", "Autre").alias("operation_name")
        )
        .distinct()
        .filter(F.col("operation_code").isNotNull())
    )


def dim_product(accounts: DataFrame) -> DataFrame:
    """Distinct product (code, name) pairs with the ``NULL`` token replaced inside the text."""
    out = accounts.select(
        C.replace_token("product_code", PRODUCT_CODE_FOR_TOKEN).alias("product_code"),
        C.replace_token("product_name", PRODUCT_NAME_FOR_TOKEN).alias("product_name"),
    )
    return drop_incomplete(out).distinct()


def dim_activity_type(interactions: DataFrame) -> DataFrame:
    """Distinct non-null interaction types with their two-letter code (codes may collide)."""
    return (
        interactions.select("activity_type")
        .filter(F.col("activity_type").isNotNull())
        .distinct()
        .withColumn("activity_code", C.prefix_code("activity_type", 2))
    )


def bridge_customer_account(party_accounts: DataFrame) -> DataFrame:
    """Distinct (account, customer, role) links with both keys present and a non-null role."""
    links = party_accounts.select(
        F.col("account_code").alias("account_id"),
        F.col("customer_code").alias("customer_id"),
        "role",
    )
    return require_keys(
        links, {"account_id": C.NULL_TOKEN, "customer_id": C.NULL_TOKEN, "role": None}
    ).distinct()


def fact_account_month(account_history: DataFrame) -> DataFrame:
    """One row per account-month row: month key, typed flags, defaulted product and state."""
    return account_history.select(
        C.month_key("year_month").alias("date_key"),
        F.col("account_code").alias("account_id"),
        C.replace_token("product_code", PRODUCT_CODE_FOR_TOKEN).alias("product_code"),
        C.flag("is_open").alias("is_open"),
        C.flag("is_asv").alias("is_asv"),
        C.flag("is_pledged").alias("is_pledged"),
        C.replace_token("account_state", ACCOUNT_STATE_FOR_TOKEN).alias("account_state"),
    )


def fact_balance(positions: DataFrame) -> DataFrame:
    """Valuations with a day key; rows missing a value are dropped, repeats and undated rows kept."""
    kept = drop_incomplete(positions, ["account_code", "securities_value", "cash_value", "position_at"])
    return kept.select(
        F.col("account_code").alias("account_id"),
        C.money("securities_value").alias("securities_value"),
        C.money("cash_value").alias("cash_value"),
        C.day_key("position_at").alias("date_key"),
    )


def fact_transaction(operations: DataFrame) -> DataFrame:
    """Booked operations with day key, defaulted instrument and amounts, bad keys rejected.

    The operation code is compared with lower-case ``null`` only, so ``NULL`` passes.
    """
    text = operations.select(
        F.col("account_code").alias("account_id"),
        "operation_code",
        C.day_key("effective_at").alias("date_key"),
        C.replace_token("instrument_code", UNKNOWN_INSTRUMENT_ID).alias("instrument_id"),
        C.default_missing("quantity", "0.0").alias("quantity"),
        C.default_missing("gross_amount", "0.0").alias("gross_amount"),
    )
    kept = drop_incomplete(text).filter(
        (F.col("date_key") != F.lit("null"))
        & (F.col("operation_code") != F.lit("null"))
        & (F.col("account_id") != F.lit(C.NULL_TOKEN))
    )
    return kept.select(
        "account_id",
        "operation_code",
        "date_key",
        "instrument_id",
        C.quantity("quantity").alias("quantity"),
        C.money("gross_amount").alias("gross_amount"),
    )


def fact_interaction(interactions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Interactions resolved to customers through their contact, with day key and activity code."""
    resolved = interactions.join(contacts.select("contact_id", "customer_code"), "contact_id")
    out = resolved.select(
        F.col("customer_code").alias("customer_id"),
        C.day_key("activity_at").alias("date_key"),
        C.prefix_code("activity_type", 2).alias("activity_code"),
    )
    return drop_incomplete(out.filter(C.is_present("customer_id")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over views named after the feeds; the tests compare the builders with it.

def _day_key_sql(c: str) -> str:
    return f"replace(split_part(lower({c}), ' ', 1), '-', '')"


BRIDGE_CTE_SQL = """
bridge AS (
  SELECT DISTINCT account_code AS account_id, customer_code AS customer_id, role
  FROM party_accounts
  WHERE account_code IS NOT NULL AND account_code <> 'NULL'
    AND customer_code IS NOT NULL AND customer_code <> 'NULL' AND role IS NOT NULL
)"""

FACT_TRANSACTION_CTE_SQL = f"""
ft_text AS (
  SELECT account_code AS account_id, operation_code,
         {_day_key_sql('effective_at')} AS date_key,
         replace(instrument_code, 'NULL', 'UNCONNU') AS instrument_id,
         CASE WHEN quantity IS NULL OR quantity = 'NULL' THEN '0.0' ELSE quantity END AS quantity,
         CASE WHEN gross_amount IS NULL OR gross_amount = 'NULL' THEN '0.0' ELSE gross_amount END AS gross_amount
  FROM account_operations
),
fact_transaction AS (
  SELECT account_id, operation_code, date_key, instrument_id,
         TRY_CAST(quantity AS DOUBLE) AS quantity,
         TRY_CAST(gross_amount AS DECIMAL(18,2)) AS gross_amount
  FROM ft_text
  WHERE account_id IS NOT NULL AND operation_code IS NOT NULL AND date_key IS NOT NULL
    AND instrument_id IS NOT NULL AND quantity IS NOT NULL AND gross_amount IS NOT NULL
    AND date_key <> 'null' AND operation_code <> 'null' AND account_id <> 'NULL'
)"""

FACT_BALANCE_CTE_SQL = f"""
fact_balance AS (
  SELECT account_code AS account_id,
         TRY_CAST(securities_value AS DECIMAL(18,2)) AS securities_value,
         TRY_CAST(cash_value AS DECIMAL(18,2)) AS cash_value,
         {_day_key_sql('position_at')} AS date_key
  FROM positions
  WHERE account_code IS NOT NULL AND securities_value IS NOT NULL
    AND cash_value IS NOT NULL AND position_at IS NOT NULL
)"""

FACT_ACCOUNT_MONTH_CTE_SQL = """
fact_account_month AS (
  SELECT lower(year_month || '01') AS date_key, account_code AS account_id,
         replace(product_code, 'NULL', 'cbcc') AS product_code,
         coalesce(TRY_CAST(is_open AS INTEGER), 0) AS is_open,
         coalesce(TRY_CAST(is_asv AS INTEGER), 0) AS is_asv,
         coalesce(TRY_CAST(is_pledged AS INTEGER), 0) AS is_pledged,
         replace(account_state, 'NULL', 'Non defini') AS account_state
  FROM account_history
)"""

FACT_INTERACTION_CTE_SQL = f"""
fact_interaction AS (
  SELECT * FROM (
    SELECT c.customer_code AS customer_id, {_day_key_sql('i.activity_at')} AS date_key,
           substr(i.activity_type, 1, 2) AS activity_code
    FROM interactions i JOIN contacts c ON i.contact_id = c.contact_id
    WHERE c.customer_code IS NOT NULL AND c.customer_code <> 'NULL'
  ) t
  WHERE customer_id IS NOT NULL AND date_key IS NOT NULL AND activity_code IS NOT NULL
)"""


def dim_customer_sql(as_of_year: int) -> str:
    """DuckDB statement of the customer dimension for ``as_of_year``."""
    return f"""
dim_customer AS (
  SELECT DISTINCT * FROM (
    SELECT c.customer_code AS customer_id, c.status, n.full_name, p.department,
           CASE WHEN TRY_CAST(p.birth_year AS INTEGER) >= 1900
                THEN abs(TRY_CAST(p.birth_year AS INTEGER) - {int(as_of_year)}) ELSE 65 END::INTEGER AS age,
           CASE WHEN p.birth_country IS NULL OR p.birth_country = 'NULL' THEN 'france' ELSE p.birth_country END AS birth_country,
           CASE WHEN p.birth_year IS NULL OR p.birth_year = 'NULL' THEN '1980' ELSE p.birth_year END AS birth_year,
           CASE WHEN p.title IS NULL OR p.title = 'NULL' THEN 'autre' ELSE p.title END AS title,
           CASE WHEN p.gender IS NULL OR p.gender = 'NULL' THEN 'autre' ELSE p.gender END AS gender,
           CASE WHEN p.marital_status IS NULL OR p.marital_status = 'NULL' THEN 'autre' ELSE p.marital_status END AS marital_status,
           CASE WHEN p.occupation_group IS NULL OR p.occupation_group = 'NULL' THEN 'autre' ELSE p.occupation_group END AS occupation_group,
           CASE WHEN p.occupation IS NULL OR p.occupation = 'NULL' THEN 'autre' ELSE p.occupation END AS occupation
    FROM contacts c
    JOIN party_names n ON c.customer_code = n.customer_code
    JOIN parties p ON c.customer_code = p.customer_code
  ) t
  WHERE customer_id IS NOT NULL AND status IS NOT NULL AND full_name IS NOT NULL
    AND department IS NOT NULL
)"""


DIM_CUSTOMER_SQL = "WITH " + dim_customer_sql(2020) + " SELECT * FROM dim_customer"

DIM_ACCOUNT_SQL = """
SELECT DISTINCT account_code AS account_id FROM party_accounts WHERE account_code IS NOT NULL
"""

DIM_DATE_SQL = """
SELECT date_key, calendar_date, year, month, day, weekday, is_business_day FROM calendar_days
"""

DIM_INSTRUMENT_SQL = """
SELECT DISTINCT * FROM (
  SELECT instrument_code AS instrument_id, category, instrument_name,
         CASE WHEN issuer IS NULL OR issuer = 'NULL' THEN 'Autre' ELSE issuer END AS issuer,
         CASE WHEN issue_country IS NULL OR issue_country = 'NULL' THEN '001' ELSE issue_country END AS issue_country
  FROM instruments
) t
WHERE instrument_id IS NOT NULL AND category IS NOT NULL AND instrument_name IS NOT NULL
UNION ALL
SELECT 'UNCONNU', 'Autre', 'Autre Instrument', 'Autre Emetteur', '001'
"""

DIM_OPERATION_SQL = """
SELECT DISTINCT operation_code,
       CASE WHEN operation_name IS NULL OR operation_name = 'NULL' THEN 'Autre' ELSE operation_name END AS operation_name
FROM account_operations WHERE operation_code IS NOT NULL
"""

DIM_PRODUCT_SQL = """
SELECT DISTINCT * FROM (
  SELECT replace(product_code, 'NULL', 'cbcc') AS product_code,
         replace(product_name, 'NULL', 'carte bancaire Compte courant') AS product_name
  FROM accounts
) t WHERE product_code IS NOT NULL AND product_name IS NOT NULL
"""

DIM_ACTIVITY_TYPE_SQL = """
SELECT DISTINCT activity_type, substr(activity_type, 1, 2) AS activity_code
FROM interactions WHERE activity_type IS NOT NULL
"""

BRIDGE_CUSTOMER_ACCOUNT_SQL = "WITH " + BRIDGE_CTE_SQL + " SELECT * FROM bridge"
FACT_ACCOUNT_MONTH_SQL = "WITH " + FACT_ACCOUNT_MONTH_CTE_SQL + " SELECT * FROM fact_account_month"
FACT_BALANCE_SQL = "WITH " + FACT_BALANCE_CTE_SQL + " SELECT * FROM fact_balance"
FACT_TRANSACTION_SQL = "WITH " + FACT_TRANSACTION_CTE_SQL + " SELECT * FROM fact_transaction"
FACT_INTERACTION_SQL = "WITH " + FACT_INTERACTION_CTE_SQL + " SELECT * FROM fact_interaction"

FACT_TRANSACTION_BY_MONTH_SQL = (
    "WITH " + FACT_TRANSACTION_CTE_SQL + " SELECT *, substr(date_key, 1, 6) AS month FROM fact_transaction"
)
DAILY_INTERACTIONS_SQL = (
    "WITH " + FACT_INTERACTION_CTE_SQL
    + " SELECT activity_code, date_key, count(*)::BIGINT AS interactions FROM fact_interaction GROUP BY 1, 2"
)
