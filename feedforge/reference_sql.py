"""Reference SQL (DuckDB dialect) stating what some jobs return, over the stored tables.

Tests run each statement in DuckDB with the tables registered as views under
their names and compare it with the Spark job. Only jobs whose result is plain
relational logic over the bronze tables have an entry here; the statements live
beside the code of their jobs.
"""

from feedforge import jobs
from feedforge.plans import products, reports

QUERIES: dict[str, str] = {
    "trim_fields": jobs.TRIM_FIELDS_SQL,
    "normalize_category": jobs.NORMALIZE_CATEGORY_SQL,
    "split_full_name": jobs.SPLIT_FULL_NAME_SQL,
    "strip_annotation": jobs.STRIP_ANNOTATION_SQL,
    "validate_email": jobs.VALIDATE_EMAIL_SQL,
    "to_boolean": jobs.TO_BOOLEAN_SQL,
    "to_numeric": jobs.TO_NUMERIC_SQL,
    "abs_measures": jobs.ABS_MEASURES_SQL,
    "to_date_sentinel": jobs.TO_DATE_SENTINEL_SQL,
    "require_key": jobs.REQUIRE_KEY_SQL,
    "drop_placeholder_rows": jobs.DROP_PLACEHOLDER_ROWS_SQL,
    "fill_sentinels": jobs.FILL_SENTINELS_SQL,
    "tag_source": jobs.TAG_SOURCE_SQL,
    "dedupe_keep_best": jobs.DEDUPE_KEEP_BEST_SQL,
    "dim_products": products.DIM_PRODUCTS_SQL,
    "payment_status_reconciliation": reports.PAYMENT_STATUS_RECONCILIATION_SQL,
    "data_quality_scorecard": reports.DATA_QUALITY_SCORECARD_SQL,
    "late_delivery_report": reports.LATE_DELIVERY_REPORT_SQL,
    "key_conflict_report": reports.KEY_CONFLICT_REPORT_SQL,
}
