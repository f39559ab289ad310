"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Timestamps are UTC; dates derived from them (expiry days, alert age) are UTC dates.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Sensible defaults for a job session; a cluster's own settings take precedence.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every rule depends on (the session time zone) on a given session."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "stockwatch", **conf: str) -> SparkSession:
    """A session with the job defaults; pass `master` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **REQUIRED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return prepare(builder.getOrCreate())
