"""Where jobs keep the tables they write.

Jobs that persist intermediate or final tables (clean listings, audits,
model bundles, streaming checkpoints) write below the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, so that every executor and any
restarted driver sees the same files.  The folder is read from the session.
Only a ``local[...]`` session, where driver and executors share one machine,
falls back to a fresh temporary folder when none is set; on a cluster a
missing setting is an error.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue import __version__

INPUT_TABLES = ("car_listings", "vendor_listings", "price_requests", "model_catalog")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when it was set at run
    time with ``setCheckpointDir``.  Raises when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder if the context has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_root(spark)}/intermediate/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet to the shared folder and read it back.

    Later steps then start from files that outlive lost executors, and read
    only the columns they need.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def code_fingerprint() -> str:
    """Short hash of the source files behind the price jobs.

    Workspaces are keyed by it, so outputs (model bundles, stream
    checkpoints) written by one version of the code are never picked up by
    another.  The text-corpus operators keep nothing there and don't count.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, dirs, files in sorted(os.walk(package)):
        dirs[:] = sorted(d for d in dirs if d != "llm")
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    digest.update(name.encode("utf-8") + b"\0" + f.read())
    return digest.hexdigest()[:10]


def files_version(spark: SparkSession, tables_dir: str) -> str:
    """Hash of the names, sizes and times of the tables' files; no file is opened."""
    found = []
    for name in INPUT_TABLES:
        try:
            files = spark.read.format("binaryFile").load(f"{tables_dir.rstrip('/')}/{name}.parquet")
        except AnalysisException:
            continue
        found.append(files.select("path", "length", "modificationTime"))
    if not found:
        return "none"
    row = reduce(DataFrame.unionByName, found).agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(repr(tuple(row)).encode("utf-8")).hexdigest()[:10]


class Workspace:
    """Output locations of the jobs that run over one folder of input tables.

    Paths are ``<shared root>/autovalue-<version>-<code hash>/<input tag>/<name>``,
    where the tag is derived from the input folder and the names, sizes and
    times of its files.  Runs over different inputs, replaced tables or with
    different code never share outputs, while reruns over the same input find
    their earlier bundle and streaming checkpoints.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        base = root if root is not None else f"{shared_root(spark)}/autovalue-{__version__}-{_FINGERPRINT}"
        norm = os.path.normpath(tables_dir)
        tag = os.path.basename(norm) + "-" + hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
        tag += "-" + files_version(spark, tables_dir)
        self.base = base.rstrip("/") + "/" + tag

    def path(self, *parts: str) -> str:
        return "/".join([self.base, *parts])


_FINGERPRINT = code_fingerprint()
