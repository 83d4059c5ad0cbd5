"""Typed order and payment tables built from the bronze CSV feeds, one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.functions import cleaning as C
from feedforge.operators.dedupe import keep_best, tie_break_order


def _value(c: str, default: str | None = None) -> Column:
    """The trimmed text; NULL or blank text becomes ``default``."""
    text = F.nullif(C.trim_spaces(c), F.lit(""))
    return text if default is None else F.coalesce(text, F.lit(default))


def _noted_value(c: str) -> Column:
    """The trimmed text before an operator's '<-- note'; NULL if nothing is left."""
    return F.nullif(F.trim(F.substring_index(c, "<--", 1)), F.lit(""))


def fact_orders(raw_a: DataFrame, raw_c: DataFrame) -> DataFrame:
    """One row per order_id of both clients' order feeds: the one with the latest date.

    Rows without a key are left out. Missing dates are 1900-01-01, malformed ones NULL and
    thereby last. Client C's feed has no channel. Equal dates are told apart by the other columns, ascending.
    """

    def typed(raw: DataFrame, channel: Column, source: str) -> DataFrame:
        return raw.where(C.has_key("order_id")).select(
            _value("order_id").alias("order_id"),
            _value("customer_id", S.UNKNOWN_CUSTOMER).alias("customer_key"),
            C.to_date_or_sentinel("order_date").alias("order_date"),
            F.upper(_noted_value("order_status")).alias("order_status"),
            channel.alias("channel"),
            F.lit(source).alias("client_source"),
        )

    rows = typed(raw_a, _noted_value("channel"), S.CLIENT_A_CSV).unionByName(typed(raw_c, F.lit(None).cast("string"), S.CLIENT_C_CSV))
    order = [("day", "desc"), ("customer_key", "asc"), ("order_status", "asc"), ("channel", "asc"), ("client_source", "asc")]
    return keep_best(rows.withColumn("day", F.unix_date("order_date")), ["order_id"], order).drop("day")


def fact_payments(raw: DataFrame) -> DataFrame:
    """One row per payment_id of client C's payment feed: the one with the largest absolute amount.

    Rows without a key are left out. Malformed amounts are NULL and thereby last; currencies of more than three
    characters are NULL. Equal amounts are told apart by the other columns, ascending.
    """
    rows = raw.where(C.has_key("payment_id")).select(
        _value("payment_id").alias("payment_id"),
        _value("order_id", S.UNKNOWN_ORDER).alias("order_id"),
        _value("payment_method", S.UNKNOWN_METHOD).alias("payment_method"),
        F.abs(C.to_money("amount")).alias("amount"),
        C.short_code(_value("currency", S.DEFAULT_CURRENCY)).alias("currency"),
        F.upper(_noted_value("status")).alias("payment_status"),
        F.lit(S.CLIENT_C_CSV).alias("client_source"),
    )
    return keep_best(rows, ["payment_id"], tie_break_order(rows.columns, [("amount", "desc")], exclude=("payment_id",)))
