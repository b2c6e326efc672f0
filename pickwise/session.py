"""Session settings and the shared working folder of a job.

Jobs that persist tables (catalogs, history versions, stream checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``. The
setting is read from the session. Only a session on one machine may leave it
unset: it then gets a folder below its SQL warehouse. On a cluster that folder
might lie on one machine, so a missing setting is an error there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: parsed JSON keeps the last of repeated keys,
# as the service's JSON parser does. Rows dealt by picklist stay where they are when
# they are joined on the list and more columns, such as the grams of names. Python workers get
# rows by size: ten thousand packed picklists, Spark's usual batch, take gigabytes once unpacked.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
}


def ensure_settings(spark: SparkSession) -> None:
    """Apply the SQL settings the operators depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = warehouse.rstrip("/") + "/_pickwise_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
