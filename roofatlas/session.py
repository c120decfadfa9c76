"""Spark session builder tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Geometry and JSON are expensive to process per byte, so split even modest files into one task per row group.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column operation costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default cache size of 100, and recompiled classes lose JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("roofatlas").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
