"""Stage tables and report exports.

Stage tables cut the lineage between pipeline stages: each is written as
Parquet under the session's checkpoint directory (``spark.checkpoint.dir``,
a shared folder on a cluster) and read back, so a later stage can rerun alone
and a lost executor never forces a recomputation from the raw extracts.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import EXACT_CSV


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the (possibly distributed) file system."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def delete_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, or its warehouse where none is set; both
    name shared storage on a cluster."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path."""
    p, fs = _hadoop_path(spark, path)
    return str(fs.makeQualified(p))


def input_state(spark: SparkSession, tables_path: str, names: Iterable[str]) -> str:
    """The folder's full address with the size, file count and last change of each
    table in it; another text means other input."""
    _, fs = _hadoop_path(spark, tables_path)
    state = [qualified(spark, tables_path)]
    for name in names:
        for fmt in ("parquet", "csv"):
            p, _ = _hadoop_path(spark, os.path.join(tables_path, f"{name}.{fmt}"))
            if fs.exists(p):
                total = fs.getContentSummary(p)
                state.append(f"{name}.{fmt}:{total.getLength()}:{total.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}")
    return "|".join(state)


def _code_fingerprint() -> str:
    base = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for dirpath, _, files in sorted(os.walk(base)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


#: Scratch folders that this process has written and not yet deleted.
_SCRATCH: list[str] = []


def scratch_table(df: DataFrame) -> DataFrame:
    """Write an intermediate result under the checkpoint directory and read it back.

    Those made while a stage table is built are deleted once it is written.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "wardflow-scratch", spark.sparkContext.applicationId, uuid.uuid4().hex)
    df.write.parquet(path)
    _SCRATCH.append(path)
    return spark.read.schema(df.schema).parquet(path)


#: Longest method, in bytes, of the code that Spark makes for a stage table.  HotSpot interprets
#: methods above 8,000 bytes; Spark's own limit is far above that.
COMPILED = 8000
#: The same for a table of some fifty columns or more.  Their methods stay below 8,000 bytes, but
#: are compiled so late that reading such a table took several times longer.
COMPILED_SOON = 2000


@contextmanager
def fast_steps(spark: SparkSession, longest: int = COMPILED) -> Iterator[None]:
    """Have Spark split its code into methods that the JVM compiles, and limit Arrow batches
    by rows alone: for a limit in bytes, all columns are measured again at each row."""
    settings = {"spark.sql.codegen.hugeMethodLimit": str(longest), "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class StageStore:
    """Named stage tables of one study run, under one directory.

    The directory is keyed by the state of the input files, the study parameters
    and the library version, so a rerun with the same inputs reuses finished stages
    and neither changed tables nor a changed library read stale ones.

    Every write goes to a folder of its own under the stage's name and counts once
    Spark has marked it as finished.  So a stopped run leaves nothing that is ever
    read, and runs at the same time don't disturb each other.
    """

    def __init__(self, spark: SparkSession, key: str, root: str | None = None):
        self.spark = spark
        digest = hashlib.sha1(f"{key}|{CODE_FINGERPRINT}".encode()).hexdigest()[:16]
        self.base = root or checkpoint_root(spark)
        self.root = os.path.join(self.base, f"wardflow-{digest}")

    def finished(self, name: str) -> str | None:
        """Folder of the finished copy of a stage table, if there is one."""
        stage = os.path.join(self.root, name)
        copies = (os.path.join(stage, copy) for copy in list_dir(self.spark, stage))
        return next((c for c in copies if path_exists(self.spark, os.path.join(c, "_SUCCESS"))), None)

    def get_or_write(self, name: str, build, wide: bool = False) -> DataFrame:
        """The stage table ``name``, built and written first unless a finished copy exists.

        ``wide`` is for tables made from rows of some fifty columns or more.
        """
        path = self.finished(name)
        if path is None:
            before = len(_SCRATCH)
            path = os.path.join(self.root, name, uuid.uuid4().hex)
            with fast_steps(self.spark, COMPILED_SOON if wide else COMPILED):
                build().write.parquet(path)
            for scratch in _SCRATCH[before:]:
                delete_dir(self.spark, scratch)
            del _SCRATCH[before:]
        return self.spark.read.parquet(path)


def export_csv(df: DataFrame, path: str, site: str | None = None, single_file: bool = True,
               partition_by: list[str] | None = None) -> str:
    """Write a report with a header row, tagged with the site name.

    Reports are aggregates, so they are written as one file (per partition
    value with ``partition_by``); pass ``single_file=False`` for row-level exports.
    Fields are quoted, so text with commas, quotes or line breaks reads back unchanged;
    nested columns become JSON text.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    df = df.withColumns({c: F.to_json(c) for c in nested})
    if site is not None:
        df = df.withColumn("site_name", F.lit(site))
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode("overwrite").options(**EXACT_CSV, quoteAll=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def export_set(spark: SparkSession, reports: dict[str, DataFrame], folder: str, site: str) -> DataFrame:
    """Export a set of reports and a ``manifest`` with the rows written to each.

    Every report replaces its earlier version.  The manifest goes last, so one whose
    ``run`` differs from that of a report's neighbours tells of an unfinished export.
    """
    run, written = uuid.uuid4().hex, []
    for name, report in reports.items():
        seen = Observation()
        export_csv(report.observe(seen, F.count("*").alias("n_rows")), os.path.join(folder, name), site)
        written.append((name, seen.get["n_rows"], run))
    manifest = spark.createDataFrame(written, "report string, n_rows bigint, run string")
    export_csv(manifest, os.path.join(folder, "manifest"), site)
    return manifest


def export_json(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a small nested result (one object per row) as JSON lines.

    ``single_file=False`` keeps the tasks that make the rows apart.
    """
    (df.coalesce(1) if single_file else df).write.mode("overwrite").json(path)
    return path
