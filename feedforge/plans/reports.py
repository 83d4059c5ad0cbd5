"""Reports over the fact rows and the bronze tables.

Conventions: a *transaction* is a (client_source, transaction_id) with a
non-NULL id, and its total is the largest non-NULL total_amount among its rows
(the payment total repeats on every line, so it is counted once). Every report
aggregates in two levels (per transaction, then per report key); both levels
combine map-side before their shuffle, so a hot customer, day or SKU never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.functions import cleaning as C
from feedforge.functions import json as J
from feedforge.functions import shapes
from feedforge.functions import xml as X
from feedforge.operators import nested

def _real_date() -> F.Column:
    """order_date is known: neither NULL nor the 1900-01-01 sentinel."""
    return F.col("order_date").isNotNull() & (F.col("order_date") != F.lit(S.SENTINEL_DATE).cast("date"))


def _per_transaction(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, transaction_id): line rows, quantity sum and the transaction total."""
    return facts.groupBy(*keys, "transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("quantity"),
        F.max("total_amount").alias("total"),
        F.min(F.when(_real_date(), F.col("order_date"))).alias("first_date"),
        F.max(F.when(_real_date(), F.col("order_date"))).alias("last_date"),
    )


def daily_revenue_by_client(facts: DataFrame) -> DataFrame:
    per_txn = _per_transaction(facts, ["client_source", "order_date"])
    has_id = F.col("transaction_id").isNotNull()
    return per_txn.groupBy("client_source", "order_date").agg(
        F.count("transaction_id").alias("transactions"),
        F.sum("rows").cast("bigint").alias("item_rows"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.when(has_id, F.col("total"))).cast("decimal(20,2)").alias("revenue"),
    )


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Trailing seven calendar days per client. The input has one row per client and day,
    so the window's partitions are bounded by the calendar, not by the data volume."""
    days = daily.where(_real_date()).select("client_source", "order_date", "revenue")
    w = Window.partitionBy("client_source").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return days.select(
        "client_source", "order_date", "revenue",
        F.sum("revenue").over(w).cast("decimal(24,2)").alias("revenue_7d"),
    )


def top_skus_by_quantity(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling SKUs per client (ties by SKU). The rank filter becomes a
    per-partition top-k before the shuffle (WindowGroupLimit)."""
    per_sku = facts.where(F.col("sku").isNotNull()).groupBy("client_source", "sku").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("quantity")
    )
    w = Window.partitionBy("client_source").orderBy(F.col("quantity").desc(), F.col("sku").asc())
    return per_sku.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "client_source", "rank", "sku", "quantity"
    )


def sku_pair_counts(facts: DataFrame) -> DataFrame:
    """Transactions per client containing both SKUs of an unordered pair."""
    baskets = facts.where(F.col("transaction_id").isNotNull() & F.col("sku").isNotNull()).select(
        "client_source", "transaction_id", "sku"
    ).distinct()
    a, b = baskets.alias("a"), baskets.alias("b")
    pairs = a.join(
        b,
        (F.col("a.client_source") == F.col("b.client_source"))
        & (F.col("a.transaction_id") == F.col("b.transaction_id"))
        & (F.col("a.sku") < F.col("b.sku")),
    )
    return pairs.groupBy(F.col("a.client_source").alias("client_source"), F.col("a.sku").alias("sku_a"), F.col("b.sku").alias("sku_b")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def approx_distinct_customers_by_day(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct customers per client and day from mergeable HLL sketches (exact for small groups)."""
    return facts.groupBy("client_source", "order_date").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k))).cast("double").alias("customers_est")
    )


def transaction_totals(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("transaction_id").isNotNull()).groupBy("client_source", "transaction_id").agg(
        F.max("total_amount").alias("total")
    )


def approx_total_percentiles(facts: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Median, p90 and p99 of transaction totals per client from a mergeable quantile sketch."""
    pct = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return transaction_totals(facts).groupBy("client_source").agg(
        F.count(F.lit(1)).alias("transactions"), pct.alias("p")
    ).select("client_source", "transactions", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def price_outlier_flags(facts: DataFrame, factor: int = 3) -> DataFrame:
    """Fact lines priced above ``factor`` times their SKU's lower median price."""
    priced = facts.where(F.col("sku").isNotNull() & F.col("unit_price").isNotNull())
    medians = priced.groupBy("client_source", "sku").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unit_price)").cast(S.MONEY).alias("sku_median")
    )
    return priced.join(medians, ["client_source", "sku"]).where(
        F.col("unit_price") > F.col("sku_median") * factor
    ).select("client_source", "transaction_id", "sku", "unit_price", "sku_median")


def payment_reconciliation(facts: DataFrame) -> DataFrame:
    """Transactions whose payment total differs from the sum of quantity x unit price of their lines."""
    line = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    incomplete = F.col("quantity").isNull() | F.col("unit_price").isNull()
    per_txn = facts.where(F.col("transaction_id").isNotNull()).groupBy("client_source", "transaction_id").agg(
        F.max("total_amount").alias("total_amount"),
        F.sum(line).alias("_sum"),
        F.count_if(incomplete).alias("_incomplete"),
    )
    line_total = F.when(F.col("_incomplete") == 0, F.col("_sum")).cast("decimal(38,2)")
    return per_txn.select("client_source", "transaction_id", line_total.alias("line_total"), "total_amount").where(
        F.col("line_total").isNotNull() & F.col("total_amount").isNotNull() & (F.col("line_total") != F.col("total_amount"))
    ).withColumn("difference", (F.col("total_amount") - F.col("line_total")).cast("decimal(38,2)"))


def customer_purchase_summary(facts: DataFrame) -> DataFrame:
    per_txn = _per_transaction(facts, ["client_source", "customer_key"])
    has_id = F.col("transaction_id").isNotNull()
    return per_txn.groupBy("client_source", "customer_key").agg(
        F.count("transaction_id").alias("transactions"),
        F.sum("rows").cast("bigint").alias("item_rows"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.when(has_id, F.col("total"))).cast("decimal(20,2)").alias("spend"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
    )


def orphan_key_report(dim: DataFrame, facts: DataFrame, orders_a: DataFrame, orders_c: DataFrame) -> DataFrame:
    """Customer references matching no dimension key, counted per source and key."""
    refs = (
        facts.select(F.lit("fact").alias("source"), F.col("customer_key"))
        .unionByName(orders_a.select(F.lit("orders_a").alias("source"), C.blank_to_null(C.trim_spaces("customer_id")).alias("customer_key")))
        .unionByName(orders_c.select(F.lit("orders_c").alias("source"), C.blank_to_null(C.trim_spaces("customer_id")).alias("customer_key")))
    )
    known = dim.select("customer_key").distinct()
    # counted first: a key that fills many rows (a sentinel, NULL) joins as one row per source
    counted = refs.groupBy("source", "customer_key").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(known, "customer_key", "left_anti").select("source", "customer_key", "rows")


def payment_status_reconciliation(payments: DataFrame, orders: DataFrame) -> DataFrame:
    rows = payments.distinct().where(C.has_key("order_id")).select(
        C.trim_spaces("order_id").alias("order_id"),
        F.upper(C.first_token("status")).alias("status"),
        F.abs(C.to_money("amount")).alias("amount"),
    )
    per_order = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(F.when(F.col("status") == "SETTLED", F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("settled_amount"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "REFUNDED").alias("refunded"),
    )
    known = orders.select(C.trim_spaces("order_id").alias("order_id")).distinct().withColumn("order_known", F.lit(True))
    return per_order.join(known, "order_id", "left").withColumn("order_known", F.coalesce("order_known", F.lit(False)))


def order_fact_coverage(orders: DataFrame, facts_xml: DataFrame) -> DataFrame:
    """Order ids present in exactly one of the order feed and the XML facts."""
    feed = orders.where(C.has_key("order_id")).select(C.trim_spaces("order_id").alias("order_id")).distinct().withColumn("in_orders", F.lit(True))
    fact = facts_xml.where(F.col("order_id") != S.UNKNOWN_ORDER).select("order_id").distinct().withColumn("in_facts", F.lit(True))
    both = feed.join(fact, "order_id", "full_outer").select(
        "order_id", F.coalesce("in_orders", F.lit(False)).alias("in_orders"), F.coalesce("in_facts", F.lit(False)).alias("in_facts")
    )
    return both.where(F.col("in_orders") != F.col("in_facts"))


def schema_drift_report(xml_docs: DataFrame, json_docs: DataFrame) -> DataFrame:
    """Element and key paths outside the expected record shape, with the number of records holding each."""
    xml_paths = nested.xml_records(xml_docs, keep=()).select(
        F.lit(S.CLIENT_A_XML).alias("client_source"),
        F.explode(F.array_distinct(shapes.xml_record_shape(F.col("record"))["paths"])).alias("path"),
    ).where(~F.col("path").isin(*S.XML_KNOWN_PATHS))
    json_paths = nested.json_transactions(json_docs, keep=()).select(
        F.lit(S.CLIENT_C_JSON).alias("client_source"),
        F.explode(shapes.json_key_paths(F.to_json("txn"))).alias("path"),
    ).where(~F.col("path").isin(*S.JSON_KNOWN_PATHS))
    return xml_paths.unionByName(json_paths).groupBy("client_source", "path").agg(F.count(F.lit(1)).alias("records"))


def duplicate_transaction_report(xml_docs: DataFrame, json_docs: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with distinct totals and copies without items."""
    xml = nested.parsed_xml_records(xml_docs, keep=()).select(
        F.lit(S.CLIENT_A_XML).alias("client_source"),
        X.text(F.col("t.TransactionID")).alias("transaction_id"),
        F.abs(C.to_money(X.text(F.col("t.Payment.Amount._VALUE")))).alias("total"),
        (F.coalesce(F.array_size(nested.xml_item_list()), F.lit(0)) <= 0).alias("empty"),
    )
    txns = nested.json_transactions(json_docs, keep=())
    js = txns.select(
        F.lit(S.CLIENT_C_JSON).alias("client_source"),
        J.present_text(F.col("txn"), "$.id").alias("transaction_id"),
        F.abs(J.money_at(F.col("txn"), "$.payment.total")).alias("total"),
        (F.coalesce(F.array_size(J.array_at(F.col("txn"), "$.items")), F.lit(0)) == 0).alias("empty"),
    )
    copies = xml.unionByName(js).where(F.col("transaction_id").isNotNull()).groupBy("client_source", "transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("total").alias("distinct_totals"),
        F.count_if("empty").alias("empty_copies"),
    )
    return copies.where(F.col("copies") >= 2)


def data_quality_scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    """Per bronze table: rows, blank keys, repeated keys, exact repeats and annotated rows."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        annotated = F.lit(False)
        for c in cols:
            annotated = annotated | F.coalesce(F.col(c).contains("<--"), F.lit(False))
        # Identical rows collapse first (NULLs compare equal in grouping), then keys.
        distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).select(
            C.blank_to_null(C.trim_spaces(cols[0])).alias("key"), "n", annotated.alias("annotated")
        )
        per_key = distinct_rows.groupBy("key").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum(F.when(F.col("annotated"), F.col("n")).otherwise(0)).alias("annotated")
        )
        blank = F.col("key").isNull()
        score = per_key.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(blank, F.col("rows"))), F.lit(0)).cast("bigint").alias("blank_key_rows"),
            F.coalesce(F.sum(F.when(~blank, F.col("rows") - 1)), F.lit(0)).cast("bigint").alias("repeated_key_rows"),
            F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("bigint").alias("exact_repeat_rows"),
            F.coalesce(F.sum("annotated"), F.lit(0)).cast("bigint").alias("annotated_rows"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = score if out is None else out.unionByName(score)
    return out


def fact_lineage_by_file(xml_docs: DataFrame, json_docs: DataFrame) -> DataFrame:
    """Per source file: document rows, records and pre-deduplication fact line rows."""
    xml_docs_n = xml_docs.groupBy("file_name").agg(F.count(F.lit(1)).alias("documents"))
    recs = nested.parsed_xml_records(xml_docs, keep=("file_name",))
    item_rows = F.when(X.text(F.col("t.TransactionID")).isNotNull(), F.coalesce(F.array_size(nested.xml_item_list()), F.lit(0))).otherwise(0)
    xml_recs = recs.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"), F.sum(item_rows).alias("item_rows"))
    xml = xml_docs_n.join(xml_recs, "file_name", "left").select(
        F.lit(S.CLIENT_A_XML).alias("client_source"), "file_name", "documents",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
    )
    doc = J.parse(F.col("raw_data"))
    txns = J.array_at(doc, "$.transactions")
    items_per_txn = F.aggregate(
        F.coalesce(txns, F.array().cast("array<variant>")), F.lit(0),
        lambda acc, t: acc + F.coalesce(F.array_size(J.array_at(t, "$.items")), F.lit(0)),
    )
    js = json_docs.select("file_name", F.coalesce(F.array_size(txns), F.lit(0)).alias("r"), items_per_txn.alias("i")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("r").cast("bigint").alias("records"), F.sum("i").cast("bigint").alias("item_rows")
    ).select(F.lit(S.CLIENT_C_JSON).alias("client_source"), "file_name", "documents", "records", "item_rows")
    return xml.unionByName(js)


# Reference SQL (DuckDB) for the reports over bronze tables.
PAYMENT_STATUS_RECONCILIATION_SQL = r"""
WITH p AS (
  SELECT DISTINCT * FROM raw_c_payments
), r AS (
  SELECT trim(order_id, ' ') AS order_id, upper(split_part(trim(status, ' '), ' ', 1)) AS status,
         abs(CASE WHEN regexp_matches(trim(amount, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN try_cast(trim(amount, ' ') AS DECIMAL(10,2)) END) AS amount
  FROM p WHERE trim(order_id, ' ') <> ''
)
SELECT order_id, count(*) AS payments,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0) AS DECIMAL(20,2)) AS settled_amount,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'REFUNDED') AS refunded,
       order_id IN (SELECT trim(order_id, ' ') FROM raw_c_orders WHERE order_id IS NOT NULL) AS order_known
FROM r GROUP BY order_id
"""


def _scorecard_sql(table: str, cols: tuple[str, ...]) -> str:
    key = f"nullif(trim({cols[0]}, ' '), '')"
    annotated = " OR ".join(f"coalesce(contains({c}, '<--'), false)" for c in cols)
    distinct_cols = ", ".join(cols)
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE {key} IS NULL) AS blank_key_rows,
       count(*) FILTER (WHERE {key} IS NOT NULL) - count(DISTINCT {key}) AS repeated_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {distinct_cols} FROM {table})) AS exact_repeat_rows,
       count(*) FILTER (WHERE {annotated}) AS annotated_rows
FROM {table}"""


DATA_QUALITY_SCORECARD_SQL = " UNION ALL ".join(_scorecard_sql(t, cols) for t, cols in S.CSV_FEEDS.values())


def currency_mix_by_client(facts: DataFrame) -> DataFrame:
    """Per client and currency: transactions, line rows and revenue (each transaction's payment once)."""
    per_txn = _per_transaction(facts, ["client_source", "currency"])
    has_id = F.col("transaction_id").isNotNull()
    return per_txn.groupBy("client_source", "currency").agg(
        F.count("transaction_id").alias("transactions"),
        F.sum("rows").cast("bigint").alias("item_rows"),
        F.sum(F.when(has_id, F.col("total"))).cast("decimal(20,2)").alias("revenue"),
    )


def late_delivery_report(landed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per delivered file: its feed, the delivery date in its folder, arrival time and delay in days.

    Reads only the path and arrival time of landed files (the content column is pruned).
    """
    folder_date = F.try_to_date(F.regexp_extract("path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
    delay = F.datediff(F.to_date("modification_time"), folder_date)
    return landed.select(
        F.col("path").alias("file_name"),
        F.nullif(F.regexp_extract("path", r"(client_[a-z]+/(?:csv/[a-z]+|xml|json))/", 1), F.lit("")).alias("feed"),
        F.col("path").startswith("landing/resend/").alias("resend"),
        folder_date.alias("folder_date"),
        F.col("modification_time").alias("arrived_at"),
        delay.alias("delay_days"),
        F.coalesce(delay > late_after_days, F.lit(False)).alias("late"),
    )


# Reference SQL (DuckDB) for the delivery report over landed_files.
LATE_DELIVERY_REPORT_SQL = r"""
SELECT path AS file_name,
       nullif(regexp_extract(path, '(client_[a-z]+/(?:csv/[a-z]+|xml|json))/', 1), '') AS feed,
       starts_with(path, 'landing/resend/') AS resend,
       try_strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE AS folder_date,
       modification_time AS arrived_at,
       datediff('day', try_strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE, modification_time::DATE) AS delay_days,
       coalesce(datediff('day', try_strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE, modification_time::DATE) > 2, false) AS late
FROM landed_files
"""


def payment_fact_match(payments: DataFrame, facts_json: DataFrame) -> DataFrame:
    """Client C's payment feed against its JSON transactions, matched by order id.

    Payments: distinct rows with a non-empty trimmed order id; settled_amount
    sums the absolute amounts of SETTLED rows. Transactions: JSON facts with a
    transaction id and a known order id, each transaction's total counted once.
    One row per order id on either side; difference = settled_amount - fact_total
    when both sides are present.
    """
    pay = payments.distinct().where(C.has_key("order_id")).select(
        C.trim_spaces("order_id").alias("order_id"),
        F.upper(C.first_token("status")).alias("status"),
        F.abs(C.to_money("amount")).alias("amount"),
    ).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(F.when(F.col("status") == "SETTLED", F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("settled_amount"),
    )
    txns = facts_json.where(F.col("transaction_id").isNotNull() & (F.col("order_id") != S.UNKNOWN_ORDER)).groupBy(
        "order_id", "transaction_id"
    ).agg(F.max("total_amount").alias("total")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total").cast("decimal(20,2)").alias("fact_total")
    )
    both = pay.withColumn("_p", F.lit(True)).join(txns.withColumn("_f", F.lit(True)), "order_id", "full_outer")
    in_payments, in_facts = F.coalesce("_p", F.lit(False)), F.coalesce("_f", F.lit(False))
    return both.select(
        "order_id",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        "settled_amount",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        "fact_total",
        in_payments.alias("in_payments"),
        in_facts.alias("in_facts"),
        (F.col("settled_amount") - F.col("fact_total")).cast("decimal(21,2)").alias("difference"),
    )


def unit_currency_mismatch(xml_docs: DataFrame) -> DataFrame:
    """Client A XML item lines priced in a currency other than the one their fact row records.

    A fact row carries a single currency, the payment's (USD when the payment
    names none), beside the item's unit price. Items whose UnitPrice names a
    different currency are listed with the file, record and item position they
    came from, so their prices can be converted or sent back. Every delivered
    copy is listed (re-deliveries included); narrow, no shuffle.
    """
    parsed = nested.parsed_xml_records(xml_docs, keep=("file_name",))
    items = nested.xml_items(parsed, keep=("file_name", "record_pos"))
    t, item = F.col("t"), F.col("item")
    rows = items.select(
        "file_name", "record_pos", "item_pos",
        X.text(t["TransactionID"]).alias("transaction_id"),
        X.text(item["SKU"]).alias("sku"),
        F.abs(C.to_money(X.text(item["UnitPrice"]["_VALUE"]))).alias("unit_price"),
        F.nullif(item["UnitPrice"]["_currency"], F.lit("")).alias("item_currency"),
        F.coalesce(F.nullif(t["Payment"]["Amount"]["_currency"], F.lit("")), F.lit(S.DEFAULT_CURRENCY)).alias("fact_currency"),
    )
    return rows.where(
        F.col("transaction_id").isNotNull() & F.col("item_currency").isNotNull() & (F.col("item_currency") != F.col("fact_currency"))
    )


def key_conflict_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys of the bronze CSV feeds delivered more than once with disagreeing values.

    Per table and key (the first column, trimmed; blank keys skipped): the rows
    holding the key and, in table order, the columns whose trimmed value is not
    the same on all of them (NULL counts as a value of its own). Only keys with
    at least one such column are listed: they are where one-row-per-key rules
    have to choose. Plain min, max and counts combine map-side before the
    shuffle, so a key holding a third of a table is reduced per task.
    """
    out = None
    for name, df in tables.items():
        key, rest = df.columns[0], df.columns[1:]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(rest):
            v = C.trim_spaces(c)
            aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"), F.count(v).alias(f"_n{i}")]
        per_key = df.where(C.has_key(key)).groupBy(C.trim_spaces(key).alias("key")).agg(*aggs)
        varies = [
            F.when((F.col(f"_lo{i}") != F.col(f"_hi{i}")) | ((F.col(f"_n{i}") > 0) & (F.col(f"_n{i}") < F.col("rows"))), F.lit(c))
            for i, c in enumerate(rest)
        ]
        conflicts = per_key.select(
            F.lit(name).alias("table_name"), "key", "rows", F.filter(F.array(*varies), lambda x: x.isNotNull()).alias("varying_columns")
        ).where(F.size("varying_columns") > 0)
        out = conflicts if out is None else out.unionByName(conflicts)
    return out


def _key_conflict_sql(table: str, cols: tuple[str, ...]) -> str:
    key, rest = cols[0], cols[1:]
    varies = ", ".join(
        f"CASE WHEN min(trim({c}, ' ')) <> max(trim({c}, ' ')) "
        f"OR (count(trim({c}, ' ')) > 0 AND count(trim({c}, ' ')) < count(*)) THEN '{c}' END"
        for c in rest
    )
    return f"""
SELECT * FROM (
  SELECT '{table}' AS table_name, trim({key}, ' ') AS key, count(*) AS rows,
         list_filter([{varies}], lambda x: x IS NOT NULL) AS varying_columns
  FROM {table} WHERE trim({key}, ' ') <> '' GROUP BY trim({key}, ' ')
) WHERE len(varying_columns) > 0"""


# Reference SQL (DuckDB): the same report over the stored bronze tables.
KEY_CONFLICT_REPORT_SQL = " UNION ALL ".join(_key_conflict_sql(t, cols) for t, cols in S.CSV_FEEDS.values())
