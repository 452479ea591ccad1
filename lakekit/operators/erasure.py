"""Erasing customers from every table that holds their data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions import integer_text_to_long, trim_spaces


def deleted_customers(versions: DataFrame) -> DataFrame:
    """Customers whose latest version in a change table is a deletion."""
    last = versions.groupBy("customer_id").agg(F.max_by(F.col("_deleted").cast("int"), "_version").alias("gone"))
    return last.where(F.col("gone") == 1).select("customer_id")


def payload_customer(raw_data: str) -> Column:
    """The customer that a raw JSON payload names: ``12``, ``" 12 "``, ``C12``, ``12.0`` and ``C12.0`` all mean 12."""
    named = trim_spaces(F.from_json(raw_data, "customer_id string")["customer_id"])
    return integer_text_to_long(F.regexp_replace(F.regexp_replace(named, "^C", ""), r"\.0$", ""))


def without_customers(df: DataFrame, customer: Column, erased: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``customer`` is not in ``erased``; rows that name no customer stay."""
    rows = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), customer.alias("customer_id"))
    return rows.join(erased, "customer_id", "left_anti").select("row.*")


def erasure_report(tables: dict[str, tuple[DataFrame, Column]], erased: DataFrame) -> DataFrame:
    """Per erased customer: how many rows each table holds of them, 0 where there are none.

    ``tables`` maps a result column to a table and the customer of its rows.  Rows
    are counted per customer before anything is joined, so hot customers cost no more.
    """
    counts = [
        df.select(customer.alias("customer_id")).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        .select("customer_id", *[(F.col("n") if name == c else F.lit(0).cast("bigint")).alias(c) for c in tables])
        for name, (df, customer) in tables.items()
    ]
    held = reduce(DataFrame.unionByName, counts).groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in tables])
    return erased.join(held, "customer_id", "left").select("customer_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in tables])
