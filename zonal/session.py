"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Folder for tables, checkpoints and exports written by jobs.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    without it the job stops, as executors could not read each other's files.
    A local session without that setting gets a private temporary folder.
    """
    sc = _context(spark)
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and sc is not None:
        current = sc.getCheckpointDir()
    if not current:
        if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="zonal-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession) -> int:
    sc = _context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    base = work_dir(spark)
    path = f"{base}/zonal/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later stages do not
    recompute (or re-read) what produced it; reliable, survives executor loss."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (Arrow-batched steps run
    there).  Zips the package once per session into the work folder."""
    import zipfile

    import zonal

    key = "spark.zonal.shipped"
    if spark.conf.get(key, None):
        return
    pkg_dir = os.path.dirname(os.path.abspath(zonal.__file__))
    target = tempfile.mkdtemp(prefix="zonal-pkg-") if "://" in work_dir(spark) else run_dir(spark, "package")
    target = target.replace("file:", "", 1)
    archive = os.path.join(target, "zonal.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc = _context(spark)
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    spark.conf.set(key, archive)
