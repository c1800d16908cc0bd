"""Small-basket customers: the TPC-DS q73 shape on the order-line star schema.

``lineitem`` is the fact and ``l_orderkey`` the ticket; ``orders`` gives the
purchase date and customer, ``supplier`` plays the store and ``part`` the
household. Every dimension predicate is written on its own table so Catalyst
pushes it into that scan, and the join to the fact reduces it before grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def small_basket_customers(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame,
                           part: DataFrame, customer: DataFrame,
                           years: tuple[int, ...] = (1996, 1997, 1998),
                           days: tuple[int, ...] = (1, 2), max_nation: int = 15,
                           min_price_per_size: float = 30.0,
                           min_lines: int = 1, max_lines: int = 5) -> DataFrame:
    """Customers whose tickets bought on early month days hold 1-5 qualifying lines."""
    # The date range repeats the year condition in a form that the scan can skip row groups by.
    early = (orders
             .where((F.col("o_orderdate") >= F.lit(dt.date(min(years), 1, 1)))
                    & (F.col("o_orderdate") < F.lit(dt.date(max(years) + 1, 1, 1))))
             .where(F.dayofmonth("o_orderdate").isin(*days) & F.year("o_orderdate").isin(*years))
             .select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"))
    stores = supplier.where(F.col("s_nationkey") < max_nation).select(
        F.col("s_suppkey").alias("l_suppkey"))
    households = part.where(
        (F.col("p_size") > 0)
        & (F.try_divide(F.col("p_retailprice"), F.col("p_size")) > min_price_per_size)
    ).select(F.col("p_partkey").alias("l_partkey"))
    lines = (lineitem.select("l_orderkey", "l_suppkey", "l_partkey")
             .join(stores, "l_suppkey").join(households, "l_partkey").join(early, "l_orderkey"))
    tickets = (lines.groupBy("l_orderkey", "o_custkey").agg(F.count(F.lit(1)).alias("cnt"))
               .where(F.col("cnt").between(min_lines, max_lines)))
    return (tickets.join(customer.select(F.col("c_custkey").alias("o_custkey"), "c_name"),
                         "o_custkey")
            .select(F.col("o_custkey").alias("c_custkey"), "c_name",
                    F.col("l_orderkey").alias("ticket"), "cnt"))


def small_basket_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["lineitem", "orders", "supplier", "part", "customer"]
    return small_basket_customers(*[read_table(spark, tables_dir, n) for n in names])


SMALL_BASKET_CUSTOMERS_SQL = """
WITH q AS (
  SELECT l.l_orderkey AS ticket, o.o_custkey, count(*) AS cnt
  FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN supplier s ON l.l_suppkey = s.s_suppkey
  JOIN part p ON l.l_partkey = p.p_partkey
  WHERE dayofmonth(o.o_orderdate) IN (1, 2) AND year(o.o_orderdate) IN (1996, 1997, 1998)
    AND s.s_nationkey < 15
    AND p.p_size > 0 AND p.p_retailprice / p.p_size > 30
  GROUP BY l.l_orderkey, o.o_custkey
  HAVING count(*) BETWEEN 1 AND 5)
SELECT c.c_custkey, c.c_name, q.ticket, q.cnt
FROM q JOIN customer c ON c.c_custkey = q.o_custkey
"""
