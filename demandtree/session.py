"""Session helpers: a configured local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "demandtree") -> SparkSession:
    """A local session with settings suited to this library's jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; Arrow carries batches to the grouped forecasting functions.
    """
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", "8")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .getOrCreate())


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and written tables.

    Read from ``spark.checkpoint.dir`` (session setting or the context's
    checkpoint directory).  Only a local session without that setting gets a
    fresh temporary folder of its own, which is then registered as the
    checkpoint directory.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="demandtree-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    path = f"{shared_folder(spark)}/demandtree/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def published_table(spark: SparkSession, name: str) -> str:
    """Where a job keeps the table ``name`` unless told otherwise: each run replaces the one before."""
    return f"{shared_folder(spark)}/demandtree/tables/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    The package is zipped once per application into the shared folder and
    added with ``addPyFile``, so grouped functions can import it wherever the
    executors run.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = f"{shared_folder(spark)}/demandtree/lib-{uuid.uuid4().hex[:8]}"
    if "://" in target:
        local = tempfile.mkdtemp(prefix="demandtree-lib-")
    else:
        os.makedirs(target, exist_ok=True)
        local = target
    archive = os.path.join(local, "demandtree.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("demandtree", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
