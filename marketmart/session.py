"""Session settings the engine relies on, and where jobs keep shared files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every query assumes: ANSI casts raise instead of returning NULL, the
# session clock is UTC so that DATE/TIMESTAMP conversions never shift, and a JSON
# object that repeats a key is valid, as the JSON grammar has it.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def ensure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the engine needs to a session it did not create."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and checkpoints there. Without the
    setting a cluster session is refused, because its executors share no
    machine-local folder; a ``local`` session, which has no other machines,
    gets a fresh temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        value = tempfile.mkdtemp(prefix="marketmart-")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
