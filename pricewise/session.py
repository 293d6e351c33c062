"""Session-level helpers: where jobs write their tables, and reading inputs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a cluster
    session must name a shared folder, since executors cannot see each other's
    local disks.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if conf_dir:
        if not current:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is unset; name a folder that all executors share"
        )
    local = tempfile.mkdtemp(prefix="pricewise-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_dir(spark)


def new_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``.

    With ``out_dir`` it is the next version, ``out_dir/job/version=N``, which later
    jobs find with ``newest_output``; earlier versions stay for those who still read
    them.  Without, it has a random name under the shared folder."""
    if not out_dir:
        return f"{shared_dir(spark)}/pricewise/{job}/{uuid.uuid4().hex[:12]}"
    folder = f"{out_dir.rstrip('/')}/{job}"
    return f"{folder}/version={max(_versions(spark, folder), default=0) + 1}"


def _versions(spark: SparkSession, folder: str, table: str | None = None) -> list[int]:
    """Numbers of the versions in ``folder``; with ``table`` only those in which the
    table at this path below the version is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path(folder))] if fs.exists(path(folder)) else []
    found = [n for n in names if re.fullmatch("version=[0-9]+", n)]
    if table is not None:
        found = [n for n in found if fs.exists(path("/".join(filter(None, (folder, n, table, "_SUCCESS")))))]
    return [int(n.removeprefix("version=")) for n in found]


def newest_output(spark: SparkSession, job: str, out_dir: str, table: str = "") -> str | None:
    """Path of the newest complete ``table`` that ``job`` wrote under ``out_dir``
    (by default the job's only one), or None."""
    folder = f"{out_dir.rstrip('/')}/{job}"
    version = max(_versions(spark, folder, table), default=None)
    return version and f"{folder}/version={version}/{table}".rstrip("/")


def output_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a job has finished writing a table to ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one input table of the data folder."""
    return spark.read.parquet(table_path(sf_dir, name))


def side_by_side(fn: Callable, items: Iterable, most: int = 4) -> list:
    """Results of ``fn`` for all items, in order.  The small Spark jobs behind them, which
    leave most of the cluster idle, run at the same time."""
    with ThreadPoolExecutor(most) as pool:
        return list(pool.map(fn, items))


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Arrow UDFs refer to functions of this package by module name, so the
    workers need the package.  It is zipped once per Spark context and added
    with ``addPyFile`` (the same as ``--py-files`` at submit time)."""
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="pricewise-pkg-")
    archive = os.path.join(folder, "pricewise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def spread(df: DataFrame) -> DataFrame:
    """One partition per core for a narrow input that feeds a much wider,
    write-heavy projection (a few large files otherwise write in few tasks);
    inputs already split finely pass unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
