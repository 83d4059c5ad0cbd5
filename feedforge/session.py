"""Session helpers: a builder for command-line runs and a shared scratch folder.

Jobs that must cut lineage or stage files write under the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster points at shared
storage. Only when it is unset (a local run or a test) do we create one.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders of the tables that ``stored`` wrote in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(app_name: str = "feedforge", master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Call-site capture for error messages costs several JVM round trips per column
        # function while plans are built; jobs build large expression trees.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a temporary folder.

    On a cluster that would be a different folder on each machine, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="feedforge-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder and read back, in partitions if columns are named.

    A stored table cuts the lineage, survives lost executors, and gives the optimizer
    its true size. It stays until it is discarded or the checkpoint folder is cleared.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        folder = _folders.pop(table)
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def materialize(df):
    """Checkpoint ``df`` (reliably, in the checkpoint root) and return the checkpointed DataFrame.

    Cuts lineage so that recomputation after a lost executor starts from stored
    data, and so that a result read while its source is being replaced stays intact.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
