"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs repeat the same steps per meter and fold, and need far more than the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # A long boosting run checkpoints often, and only the latest checkpoint is needed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Readings compress to a few bytes per row, so even small files should be split across tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wattloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
