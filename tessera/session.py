"""Session settings and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution to coalesce small shuffle
# partitions and split skewed join partitions at run time, UTC timestamps, and
# no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "tessera",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``master`` the launcher decides: ``spark-submit --master ...`` on a
    cluster, all local cores when run as plain Python.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models, streams and reports.

    It is ``spark.checkpoint.dir`` when the cluster names one.  A local session
    without that setting gets a fresh folder of its own; a cluster session
    without it is an error, because a machine-local folder is not shared.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def new_output(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder under the work folder for one run's output."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tessera`` importable by Python workers of a local session.

    Vectorised UDFs defined in the package need it on the workers.  A local
    session zips it once into its work folder and adds it with ``addPyFile``;
    on a cluster the package is expected to be installed on the executors or
    passed with ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(work_dir(spark), "pyfiles", app)
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "tessera"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="tessera")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
