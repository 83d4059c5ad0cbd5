"""Conforming the two clients' bronze customer feeds into ``dim_customers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.functions import cleaning as C
from feedforge.operators import rows as R
from feedforge.operators.dedupe import keep_best, tie_break_order

DIM_COLUMNS = tuple(f.name for f in S.DIM_CUSTOMERS_SCHEMA.fields)


def conform_customers_a(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Client A: trimmed names, validated email, upper-case tier (blank -> STANDARD), boolean flag; then the columns ``keep``."""
    return raw.where(C.has_key("customer_id")).select(
        C.trim_spaces("customer_id").alias("customer_key"),
        C.trim_spaces("first_name").alias("first_name"),
        C.trim_spaces("last_name").alias("last_name"),
        C.validate_email("email").alias("email"),
        C.upper_label("loyalty_tier", S.DEFAULT_TIER).alias("customer_segment"),
        C.to_boolean("is_active").alias("is_active"),
        F.lit(S.CLIENT_A_CSV).alias("client_source"),
        *keep,
    )


def conform_customers_c(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Client C: full name split in two, placeholder customers dropped, no segment default; then the columns ``keep``."""
    kept = R.drop_placeholder_rows(raw.where(C.has_key("customer_id")))
    return kept.select(
        C.trim_spaces("customer_id").alias("customer_key"),
        C.name_part("customer_name", 1).alias("first_name"),
        C.name_part("customer_name", 2).alias("last_name"),
        C.validate_email("email").alias("email"),
        C.upper_label("segment").alias("customer_segment"),
        C.to_boolean("is_active").alias("is_active"),
        F.lit(S.CLIENT_C_CSV).alias("client_source"),
        *keep,
    )


def union_customers(raw_a: DataFrame, raw_c: DataFrame) -> DataFrame:
    return conform_customers_a(raw_a).unionByName(conform_customers_c(raw_c))


def dim_customers(raw_a: DataFrame, raw_c: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per customer_key; among differing rows the pick is deterministic (columns ascending).

    With ``dedupe=False`` every conformed row stays, repeated keys included.
    """
    if not dedupe:
        return union_customers(raw_a, raw_c)
    order = tie_break_order(DIM_COLUMNS, [], exclude=("customer_key",))
    return keep_best(union_customers(raw_a, raw_c), ["customer_key"], order)


def upsert_customers(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge conformed delivered rows into the dimension: delivered keys win, other keys stay.

    ``delivered`` may repeat a key; one of its rows is kept. The merge is an
    anti join plus a union, so untouched keys are never rewritten row by row.
    """
    order = tie_break_order(DIM_COLUMNS, [], exclude=("customer_key",))
    new_rows = keep_best(delivered.select(*DIM_COLUMNS), ["customer_key"], order)
    kept = existing.join(new_rows.select("customer_key"), "customer_key", "left_anti")
    return kept.select(*DIM_COLUMNS).unionByName(new_rows)


def customer_versions(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every version of each customer with its time span: valid_from, valid_to (NULL while open) and is_current.

    ``existing`` holds conformed rows; each of their keys starts with one version from 1900-01-01 on.
    ``delivered`` has conformed rows with file_name, line_num and delivered_at. Of a
    key's rows with one time, the last by file and line counts; it opens
    a version when it differs from the one before, NULL being a value like any other.
    """
    details = ["first_name", "last_name", "email", "customer_segment", "is_active"]
    order = tie_break_order(DIM_COLUMNS, [], exclude=("customer_key",))
    start = keep_best(existing, ["customer_key"], order).withColumn("valid_from", F.lit(f"{S.SENTINEL_DATE} 00:00:00").cast("timestamp_ntz"))
    row = F.struct(*details, "client_source")
    last = delivered.groupBy("customer_key", F.col("delivered_at").alias("valid_from")).agg(F.max_by(row, F.struct("file_name", "line_num")).alias("row"))
    events = start.unionByName(last.select("customer_key", "row.*", "valid_from"))
    of_key = Window.partitionBy("customer_key").orderBy("valid_from")
    values = F.struct(*details)
    versions = events.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(of_key))).where("changed")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(of_key))
    return versions.select(*DIM_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def golden_customers(raw_a: DataFrame, raw_c: DataFrame, clusters: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per person: the best known details over all of the person's customer ids, and the purchases of all of them.

    ``clusters`` assigns each customer_id to a cluster_id, the person; ``purchases`` has transactions, spend and
    last_order_date per customer_key. A name or email is the most frequent non-empty value of all conformed
    rows, the first in order among equally frequent ones. Values are counted per customer before they meet
    the clusters, so repeated rows don't move.
    """
    raw_ids = [raw.where(C.has_key("customer_id")).select(C.trim_spaces("customer_id").alias("customer_id"), F.lit(source).alias("source")) for raw, source in ((raw_a, "a"), (raw_c, "c"))]
    seen = raw_ids[0].union(raw_ids[1]).groupBy("customer_id").agg(*(F.max((F.col("source") == s).cast("long")).alias(f"in_{s}") for s in "ac"))
    rows = union_customers(raw_a, raw_c)
    active = rows.groupBy(F.col("customer_key").alias("customer_id")).agg(F.max("is_active").alias("is_active"))
    bought = purchases.groupBy(F.col("customer_key").alias("customer_id")).agg(
        F.sum("transactions").alias("transactions"), F.sum("spend").alias("spend"), F.max("last_order_date").alias("last_order_date")
    )
    people = clusters.select("customer_id", F.col("cluster_id").alias("person_id"))
    totals = people.join(seen, "customer_id").join(active, "customer_id", "left").join(bought, "customer_id", "left").groupBy("person_id").agg(
        F.sum("in_a").alias("ids_a"),
        F.sum("in_c").alias("ids_c"),
        F.max("is_active").alias("is_active"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.sum("spend").cast("decimal(38,2)").alias("spend"),
        F.max("last_order_date").alias("last_order_date"),
    )
    fields = ["first_name", "last_name", "email"]
    values = rows.select(F.col("customer_key").alias("customer_id"), *fields).unpivot("customer_id", fields, "field", "value").where("value <> ''")
    counts = values.groupBy("customer_id", "field", "value").agg(F.count(F.lit(1)).alias("n")).join(people, "customer_id")
    counts = counts.groupBy("person_id", "field", "value").agg(F.sum("n").alias("n"))
    order = F.struct(-F.col("n"), "value")
    details = counts.groupBy("person_id").agg(*(F.min_by("value", F.when(F.col("field") == f, order)).alias(f) for f in fields))
    return totals.join(details, "person_id", "left").select("person_id", "ids_a", "ids_c", *fields, "is_active", "transactions", "spend", "last_order_date")
