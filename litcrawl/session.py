"""Session helpers: a configured SparkSession, the shared work folder and
shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_lock = threading.Lock()
_shipped: set = set()


def build_session(master: str = "local[*]", app: str = "litcrawl", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs expect: AQE on, UTC, no UI.

    On a cluster pass the real ``master`` (or leave it to ``spark-submit``) and
    a ``spark.sql.shuffle.partitions`` sized so one shuffle partition holds
    roughly 128-256 MB.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When
    neither is set and Spark runs in local mode, a fresh folder under the system
    temporary directory is made and registered as the checkpoint directory; on a
    cluster an unset setting is an error, since executors need a shared path.
    """
    with _lock:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            path = spark.sparkContext._jsc.sc().getCheckpointDir()
            path = path.get() if path.isDefined() else None
        if not path:
            master = spark.sparkContext.master or ""
            if not master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            path = tempfile.mkdtemp(prefix="litcrawl-work-")
            spark.conf.set("spark.checkpoint.dir", path)
        if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
            spark.sparkContext.setCheckpointDir(path)
        return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make ``litcrawl`` importable on Python workers (once per context)."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _lock:
        if key in _shipped:
            return
        target = os.path.join(tempfile.mkdtemp(prefix="litcrawl-pyfiles-"), "litcrawl.zip")
        root = os.path.dirname(_PACKAGE_DIR)
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(_PACKAGE_DIR):
                if "__pycache__" in folder:
                    continue
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(target)
        _shipped.add(key)


def materialize(df):
    """Checkpoint ``df`` into the shared work folder (cuts lineage, survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def task_parallelism(spark: SparkSession) -> int:
    """Partitions for CPU-heavy per-row work: at least the shuffle partitions and
    four tasks per core, so uneven rows (a few very long pages) still balance."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism)


def has_few_splits(df) -> bool:
    """Whether the files behind ``df`` are too small to give every core a split of its own."""
    spark = df.sparkSession
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size < spark.sparkContext.defaultParallelism * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def spread(df, *keys):
    """Hash-repartition ``df`` on ``keys`` (unique per row, so no skew) into
    :func:`task_parallelism` partitions before CPU-heavy per-row work.

    Adaptive execution sizes partitions by shuffled bytes, which can leave a
    small input that expands into much work (HTML parsing, tokenizing) in a
    single task; an explicit partition count is kept as given.  When the count
    equals the shuffle partitions and the input is already partitioned on the
    keys, Spark drops the repartition and adaptive sizing applies, which suits
    large inputs.
    """
    return df.repartition(task_parallelism(df.sparkSession), *keys)
