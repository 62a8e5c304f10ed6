"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings that suit the jobs of this package on any cluster size.  AQE
#: re-plans joins from runtime sizes, coalesces small shuffle partitions and
#: splits skewed ones; the partition sizes keep one task's input well inside
#: executor memory for the wide web rows (descriptions up to ~80 kB); set
#: ``spark.sql.shuffle.partitions`` to about the shuffled bytes / 256 MB
#: (AQE then coalesces what it does not need).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}

WAREHOUSE_CONF = "spark.cellarbook.warehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local session without one gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="cellarbook-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """Folder for named tables written by the jobs.

    ``spark.cellarbook.warehouse`` wins when set; otherwise the tables live
    beside the checkpoints in the shared checkpoint folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/cellarbook-warehouse"


def join_path(*parts: str) -> str:
    """Join path segments with '/' so that URIs such as s3a:// stay intact."""
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = out + "/" + p.strip("/")
    return out


def local_path(uri: str) -> str | None:
    """The local file system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        return uri[len("file:") :].replace("///", "/", 1) if uri.startswith("file:///") else uri[5:]
    if "://" in uri:
        return None
    return os.path.abspath(uri)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in executor Python workers.

    The package's ``.py`` files are zipped into the shared checkpoint folder
    and registered with ``addPyFile``, once per session and package.  Jobs
    that run Python on executors (``mapInPandas`` / ``applyInPandas``) call
    this before building their plan.
    """
    import hashlib
    import io
    import zipfile

    key = (id(spark.sparkContext), package.__name__)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in sorted(os.walk(root)):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, parent))
    data = buf.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    from cellarbook.sources.store import Files

    target = join_path(checkpoint_root(spark), "pyfiles", f"{package.__name__}-{digest}.zip")
    Files(spark).write_bytes_atomic(target, data)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
