"""Bronze and silver layers as folders of Parquet tables.

A layer is a folder; a table is a Parquet dataset inside it. Replacing a table
overwrites it whole (a rerun never appends); appending binds columns by name
and converts them to the table's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_layer(spark: SparkSession, base: str, layer: str) -> str:
    """Create the layer folder if it does not exist and return its path."""
    path = f"{base.rstrip('/')}/{layer}"
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)
    return path


def table_path(layer_path: str, table: str) -> str:
    return f"{layer_path.rstrip('/')}/{table}"


def table_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    p, fs = _hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def mark_complete(spark: SparkSession, path: str) -> None:
    """Put the empty file ``_SUCCESS`` into a folder, as Spark does once all of a table is written."""
    p, fs = _hadoop_path(spark, f"{path}/_SUCCESS")
    fs.create(p).close()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` taken from ``df`` by name (missing ones NULL), cast to its types."""
    cols = []
    for field in schema.fields:
        src = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None, partition_by=None) -> None:
    """Create or reset a table with exactly the rows of ``df``."""
    out = conform(df, schema) if schema is not None else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_tables(writes: list[tuple[DataFrame, str]], parallel: int = 8) -> None:
    """Replace several independent tables, submitting their Spark jobs concurrently.

    Small writes are dominated by per-job overhead; concurrent jobs share the
    executors instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(writes)))) as pool:
        for future in [pool.submit(replace_table, df, path) for df, path in writes]:
            future.result()


def create_empty_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append_table(spark: SparkSession, df: DataFrame, path: str, defaults: dict | None = None) -> None:
    """Append ``df`` to an existing table, binding columns by name, never by position.

    Columns the table has and ``df`` lacks take ``defaults`` (Column values) or NULL.
    """
    schema = spark.read.parquet(path).schema
    for name, value in (defaults or {}).items():
        if name not in df.columns:
            df = df.withColumn(name, value)
    conform(df, schema).write.mode("append").parquet(path)


def compact_table(spark: SparkSession, path: str, partition_by: list[str], file_bytes: int = 128 << 20) -> None:
    """Rewrite the partitions that have more files than one for each started ``file_bytes``; rows stay as they are.

    New files replace a partition's old ones only when all of them are written, so a
    run that fails leaves the table as it was.
    """
    table = read_table(spark, path)
    each = table.select(*partition_by, "_metadata.file_path", "_metadata.file_size").distinct()
    wanted = F.ceil(F.sum("file_size") / file_bytes)
    parts = each.groupBy(*partition_by).agg(wanted.alias("_files"), F.count(F.lit(1)).alias("_now")).where("_now > _files")
    same = " AND ".join(f"t.`{c}` <=> p.`{c}`" for c in partition_by)
    rows = table.alias("t").join(parts.alias("p"), F.expr(same)).select("t.*", "_files")
    # the share of a row follows from its values: a task that runs again deals rows out as before
    dealt = rows.repartition(*partition_by, F.pmod(F.xxhash64(*table.columns), F.col("_files"))).drop("_files")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def ntz_literal(value) -> F.Column:
    """A timestamp_ntz literal of a naive datetime, independent of any time-zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def load_time() -> F.Column:
    """The session-local time of the load; one value for every row of a query."""
    return F.localtimestamp()
