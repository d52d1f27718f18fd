"""Session helpers: shared folders and the settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.brewlake.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and reliable checkpoints there, so that a
    lost executor never loses work that was already cut from the lineage.
    Without the setting, a session that runs in one local process gets a new
    temporary folder; on a cluster there is no such folder, and this raises.
    """
    value = _conf(spark, CHECKPOINT_CONF)
    if value is None:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="brewlake-"))
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    if _conf(spark, CHECKPOINT_CONF) is None and spark.sparkContext.getCheckpointDir() is None:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the layer folders: ``spark.brewlake.warehouse``, else a folder
    inside the shared checkpoint folder."""
    value = _conf(spark, WAREHOUSE_CONF)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/brewlake-warehouse"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the warehouse for one run of a job."""
    return f"{warehouse_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def configure(spark: SparkSession) -> SparkSession:
    """Settings the jobs assume: UTC time, adaptive execution, static overwrite."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    return spark


# Credential provider of the default AWS chain (environment, profile, instance
# role) for the s3a file system of Hadoop 3.4, which uses the AWS SDK v2.
DEFAULT_CREDENTIALS_PROVIDER = "software.amazon.awssdk.auth.credentials.DefaultCredentialsProvider"


def object_store_settings(endpoint: str | None = None, path_style: bool = False,
                          credentials_provider: str = DEFAULT_CREDENTIALS_PROVIDER) -> dict[str, str]:
    """Session settings for layer roots on ``s3a://`` URIs.

    Opt-in: pass them to ``SparkSession.builder.config(map=...)``.  The
    ``hadoop-aws`` jar matching the cluster's Hadoop version must already be
    on the classpath; nothing is downloaded.
    """
    settings = {
        "spark.hadoop.fs.s3a.aws.credentials.provider": credentials_provider,
        "spark.hadoop.fs.s3a.fast.upload": "true",
    }
    if endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if path_style:
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    return settings
