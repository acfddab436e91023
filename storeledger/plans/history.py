"""Customer and product dimensions with full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeledger.functions.columns import surrogate_key
from storeledger.operators.history import merge_history, version_history
from storeledger.plans.core import CUSTOMER_TIEBREAK, PRODUCT_COLUMNS

CUSTOMER_HISTORY_COLUMNS = [
    "customer_sk", "customer_id", "address_hash_id", "country", "created_at", "currency_unit", "tax_eucountry",
    "valid_from", "valid_to", "is_current",
]
PRODUCT_TIEBREAK = [c for c in PRODUCT_COLUMNS if c not in ("product_id", "updated_at")]
PRODUCT_HISTORY_COLUMNS = ["product_sk", *[c for c in PRODUCT_COLUMNS if c != "updated_at"], "valid_from", "valid_to", "is_current"]


def customer_history(stg: DataFrame) -> DataFrame:
    """One row per customer version (customer_id, updated_at) with its validity interval."""
    h = version_history(stg, "customer_id", "updated_at", CUSTOMER_TIEBREAK)
    return h.withColumn("customer_sk", surrogate_key("customer_id")).select(*CUSTOMER_HISTORY_COLUMNS)


def product_history(stg: DataFrame) -> DataFrame:
    """One row per product version (product_id, updated_at), variants and bases alike."""
    h = version_history(stg, "product_id", "updated_at", PRODUCT_TIEBREAK)
    return h.withColumn("product_sk", surrogate_key("product_id")).select(*PRODUCT_HISTORY_COLUMNS)


# Reference SQL (DuckDB) for both histories.
CUSTOMER_HISTORY_SQL = """
SELECT md5(customer_id) AS customer_sk, customer_id, address_hash_id, country, created_at, currency_unit, tax_eucountry,
       updated_at AS valid_from, LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, updated_at ORDER BY address_hash_id NULLS LAST,
           country NULLS LAST, created_at NULLS LAST, currency_unit NULLS LAST, tax_eucountry NULLS LAST) AS rn
  FROM raw_customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL)
WHERE rn = 1
"""

PRODUCT_HISTORY_SQL = f"""
SELECT md5(CAST(product_id AS VARCHAR)) AS product_sk, {', '.join(c for c in PRODUCT_COLUMNS if c != 'updated_at')},
       updated_at AS valid_from, LEAD(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
       LEAD(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) IS NULL AS is_current
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, updated_at ORDER BY
           {', '.join(c + ' NULLS LAST' for c in PRODUCT_TIEBREAK)}) AS rn
  FROM raw_products WHERE product_id IS NOT NULL AND updated_at IS NOT NULL)
WHERE rn = 1
"""


def merge_customer_history(stored: DataFrame, stg: DataFrame) -> DataFrame:
    """Add staged customer rows to a stored customer history, closing open versions they supersede."""
    merged = merge_history(stored.drop("customer_sk"), stg, "customer_id", "updated_at", CUSTOMER_TIEBREAK)
    return merged.withColumn("customer_sk", surrogate_key("customer_id")).select(*CUSTOMER_HISTORY_COLUMNS)


def merge_product_history(stored: DataFrame, stg: DataFrame) -> DataFrame:
    """Add staged product rows to a stored product history, closing open versions they supersede."""
    merged = merge_history(stored.drop("product_sk"), stg, "product_id", "updated_at", PRODUCT_TIEBREAK)
    return merged.withColumn("product_sk", surrogate_key("product_id")).select(*PRODUCT_HISTORY_COLUMNS)
