"""Session settings the jobs are designed around.

The caller owns the session.  ``recommended_conf`` lists the settings the
plans assume on a cluster; ``build_session`` applies them for local use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions (a single series may hold a tenth of all points).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Epoch arithmetic is done on UTC instants and zone-free wall clocks.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Output stores are overwritten one series partition at a time.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tsreduce",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or fetch a session with ``RECOMMENDED_CONF`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
