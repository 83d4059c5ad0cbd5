"""Sales over time: monthly figures by segment and category or in one currency, returning customers, and segments as they were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge import schemas as S


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def monthly_sales(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions, quantity and revenue per order month, client, customer segment, product category and currency.

    ``customers`` are conformed rows, which may repeat a key: its first segment counts. ``products``
    has one row per SKU. Both are reduced to one row per key before the
    joins, so facts never multiply, and facts without a match stay with NULL. Revenue is quantity times
    unit price, in the currency of the row; rows with either missing are left out of it.
    """
    segments = customers.groupBy("customer_key").agg(F.min(F.nullif("customer_segment", F.lit(""))).alias("customer_segment"))
    categories = products.select("sku", F.upper(F.nullif("category", F.lit(""))).alias("category"))
    rows = facts.join(segments, "customer_key", "left").join(categories, "sku", "left")
    return rows.groupBy(_month("order_date").alias("order_month"), "client_source", "customer_segment", "category", "currency").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"),
    )


def retention_cohorts(facts: DataFrame) -> DataFrame:
    """Of the customers first seen in a month, how many order in each month since, per client.

    Facts without a customer or a real order date don't count. A customer's
    months are gathered in one row, at most one entry each, before cohorts are counted.
    """
    dated = facts.where((F.col("customer_key") != S.UNKNOWN_CUSTOMER) & (F.col("order_date") != F.lit(S.SENTINEL_DATE).cast("date")))
    active = dated.groupBy("client_source", "customer_key").agg(F.collect_set(_month("order_date")).alias("months"))
    seen = active.select("client_source", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = seen.groupBy("client_source", "cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    cohorts = counts.where("months_since = 0").select("client_source", "cohort_month", F.col("customers").alias("cohort_customers"))
    return counts.join(cohorts, ["client_source", "cohort_month"]).select(
        "client_source", "cohort_month", "months_since", "customers", "cohort_customers", (F.col("customers") / F.col("cohort_customers")).alias("retained")
    )


def revenue_in_usd(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly revenue per client in US dollars, and how many fact rows could not be converted.

    ``rates`` has one row per currency and day of publication: currency, valid_from, rate in dollars per unit with
    at most six decimals. A rate holds until the currency's next one. Dollars need no rate and no date. Each row's
    quantity times price is converted and rounded to cents by itself; rows that lack a part of it count as unconverted.
    """
    following = Window.partitionBy("rate_currency").orderBy("valid_from")
    spans = rates.where(F.col("currency") != S.DEFAULT_CURRENCY).select(F.col("currency").alias("rate_currency"), "valid_from", "rate")
    spans = spans.withColumn("valid_to", F.lead("valid_from").over(following))
    # spans of a currency don't overlap, so a fact row meets one at most
    valid = F.expr("currency = rate_currency AND order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)")
    rate = F.when(F.col("currency") == S.DEFAULT_CURRENCY, F.lit(1)).otherwise(F.col("rate")).cast("decimal(8,6)")
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(29,2)")  # times the rate: 38 digits, so the product is exact
    valued = facts.join(spans, valid, "left").select("client_source", _month("order_date").alias("order_month"), F.round(amount * rate, 2).alias("usd"))
    return valued.groupBy("client_source", "order_month").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("usd").isNull()).alias("unconverted_rows"), F.sum("usd").cast("decimal(38,2)").alias("revenue_usd")
    )


def segments_as_of(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Every fact row with its customer's segment on the order date, since when that version was valid, and the segment now.

    ``versions`` is a customer history (customer_key, customer_segment, valid_from, valid_to). A key's versions travel
    in one row, so each fact row is joined once and never doubled. Facts without a real order date, or
    dated before the customer's first version, have only the segment of now; unknown customers have none.
    """
    version = F.struct("valid_from", "valid_to", F.col("customer_segment").alias("segment"))
    known = versions.groupBy("customer_key").agg(F.collect_list(version).alias("versions"), F.max_by("customer_segment", "valid_from").alias("segment_now"))
    day = F.col("order_date").cast("timestamp_ntz")
    dated = F.col("order_date") != F.lit(S.SENTINEL_DATE).cast("date")
    valid = F.filter("versions", lambda v: dated & (v["valid_from"] <= day) & (v["valid_to"].isNull() | (v["valid_to"] > day)))
    rows = facts.join(known, "customer_key", "left").withColumn("version", F.get(valid, 0))
    return rows.select(
        "client_source", "transaction_id", "sku", "customer_key", "order_date", "version.valid_from",
        F.col("version.segment").alias("segment_at_order"), "segment_now",
    )
