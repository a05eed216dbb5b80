"""Spark session setup with the recommended settings for these jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(app_name: str = "tallyhouse") -> SparkSession:
    """Get or create the Spark session. Startup settings take precedence over the recommended ones."""
    # Capturing each expression's Python call site for error messages doubles the time to build a plan.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.appName(app_name).getOrCreate()
    startup_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not startup_conf.contains(key):
            spark.conf.set(key, value)
    return spark
