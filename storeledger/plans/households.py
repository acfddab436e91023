"""Households: customers connected through shared addresses across all their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.components import component_labels


def household_clusters(raw_customers: DataFrame) -> DataFrame:
    """Per customer: household_id (smallest customer_id of its household), household size and address count.

    Two customers are linked when any of their rows carry the same non-NULL
    address hash; households are the connected groups of these links. A
    customer without an address is a household alone.
    """
    customers = raw_customers.where(F.col("customer_id").isNotNull())
    edges = customers.where(F.col("address_hash_id").isNotNull()).select("customer_id", "address_hash_id").distinct()
    # One link from each customer to the smallest at the address connects an address as well as all pairs would.
    first = edges.groupBy("address_hash_id").agg(F.min("customer_id").alias("first_customer"))
    links = edges.join(first, "address_hash_id").select("customer_id", "first_customer")
    labels = component_labels(links).withColumnRenamed("node", "customer_id")
    everyone = customers.select("customer_id").distinct()
    members = everyone.join(labels, "customer_id", "left").select(
        "customer_id", F.coalesce("label", "customer_id").alias("household_id")
    )
    sizes = members.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    addresses = (
        edges.join(members, "customer_id").select("household_id", "address_hash_id").distinct()
        .groupBy("household_id").agg(F.count(F.lit(1)).alias("address_count"))
    )
    return members.join(sizes, "household_id").join(addresses, "household_id", "left").select(
        "customer_id", "household_id", F.col("household_size").cast("bigint"),
        F.coalesce("address_count", F.lit(0)).cast("bigint").alias("address_count"),
    )


# Reference SQL (DuckDB): reachability by a recursive query, fine for test-sized households.
HOUSEHOLD_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT customer_id AS c, address_hash_id AS a FROM raw_customers
  WHERE customer_id IS NOT NULL AND address_hash_id IS NOT NULL),
link AS (SELECT DISTINCT e1.c AS c, e2.c AS d FROM e e1 JOIN e e2 ON e1.a = e2.a),
reach(c, d) AS (SELECT c, d FROM link UNION SELECT r.c, l.d FROM reach r JOIN link l ON r.d = l.c),
hh AS (SELECT c, MIN(d) AS household_id, COUNT(DISTINCT d) AS household_size FROM reach GROUP BY c),
addr AS (SELECT r.c, COUNT(DISTINCT e.a) AS address_count FROM reach r JOIN e ON e.c = r.d GROUP BY r.c),
everyone AS (SELECT DISTINCT customer_id AS c FROM raw_customers WHERE customer_id IS NOT NULL)
SELECT x.c AS customer_id, COALESCE(hh.household_id, x.c) AS household_id,
       CAST(COALESCE(hh.household_size, 1) AS BIGINT) AS household_size,
       CAST(COALESCE(addr.address_count, 0) AS BIGINT) AS address_count
FROM everyone x LEFT JOIN hh ON x.c = hh.c LEFT JOIN addr ON x.c = addr.c
"""
