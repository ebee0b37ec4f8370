"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def create_session(app_name: str = "tunelake") -> SparkSession:
    """Get or create a SparkSession. Master, resources and credentials come from `spark-submit`.

    No job depends on the session time zone; it is set to UTC for analysts' ad hoc SQL.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
