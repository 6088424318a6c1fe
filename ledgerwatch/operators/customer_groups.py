"""Groups of customers that are linked through shared devices or accounts.

Organised card fraud shows as customers who use each other's devices and
accounts. Every customer of a device is linked to the smallest of them, so a
device gives as many links as it has customers, however many those are; groups
are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import decisions as D
from ledgerwatch.operators.components import connected_components
from ledgerwatch.sources import tables as T


def _links(transactions: DataFrame, shared: str) -> DataFrame:
    """(a, b): every customer of each ``shared`` id and the smallest customer of that id."""
    used = transactions.select("customer_id", shared).dropna().distinct()
    smallest = used.groupBy(shared).agg(F.min("customer_id").alias("b"))
    return used.join(smallest, shared).where("customer_id != b").select(F.col("customer_id").alias("a"), "b")


def linked_customer_groups(transactions: DataFrame) -> DataFrame:
    """One row per customer: its group (named for its smallest customer) and that group's activity.

    Ids compare as exact text, and empty text is an id. Rows without a customer
    are left out; a null device or account links nobody. Customers without
    links are groups of one.
    """
    rejected = D.normalized_status(F.col("status")) == D.REJECTED
    customers = T.written(
        transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("transactions"), F.count_if(rejected).alias("rejected")
        ),
        "customers",
    )
    groups = connected_components(_links(transactions, "device_id").union(_links(transactions, "account_id")))
    members = T.written(
        customers.join(groups.withColumnRenamed("vertex", "customer_id"), "customer_id", "left").withColumn(
            "group_id", F.coalesce("component", "customer_id")
        ),
        "customer_groups",
    )
    totals = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"),
        F.sum("transactions").alias("group_transactions"),
        F.sum("rejected").alias("group_rejected"),
    )
    return members.join(totals, "group_id").select(
        "customer_id", "group_id", "group_customers", "group_transactions", "group_rejected"
    )


LINKED_CUSTOMER_GROUPS_SQL = """
WITH RECURSIVE c AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE upper(status) = 'REJECTED') AS r
  FROM scored_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id),
u AS (
  SELECT DISTINCT customer_id, 'd' || device_id AS shared FROM scored_transactions
  WHERE customer_id IS NOT NULL AND device_id IS NOT NULL
  UNION SELECT DISTINCT customer_id, 'a' || account_id FROM scored_transactions
  WHERE customer_id IS NOT NULL AND account_id IS NOT NULL),
reached AS (
  SELECT customer_id, customer_id AS other FROM c
  UNION SELECT r.customer_id, v.customer_id
  FROM reached r JOIN u ON u.customer_id = r.other JOIN u v ON v.shared = u.shared),
g AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id),
t AS (
  SELECT group_id, count(*) AS group_customers, sum(n)::BIGINT AS group_transactions, sum(r)::BIGINT AS group_rejected
  FROM g JOIN c USING (customer_id) GROUP BY group_id)
SELECT customer_id, group_id, group_customers, group_transactions, group_rejected FROM g JOIN t USING (group_id)
"""


def run_linked_customer_groups(spark, root: str) -> DataFrame:
    return linked_customer_groups(T.read_scored(spark, root))
