"""Load metric scrapes and store the monitoring dashboard panels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldcensus.functions.numbers import to_utc_date
from foldcensus.operators.panels import dashboard
from foldcensus.plans.folders import Folders
from foldcensus.runtime import run_concurrently, materialize
from foldcensus.sources.scrapes import rejected_lines, parse_scrapes


def load_scrapes(scrapes: DataFrame, folders: Folders) -> DataFrame:
    """Append the samples from new scrapes to the ``samples`` table, and return that table.

    Unparseable lines are written to ``rejected_lines``. Reloading a scrape is a no-op.
    """
    spark = scrapes.sparkSession
    samples_table = folders.table(spark, "samples")
    rejects_table = folders.table(spark, "rejected_lines")
    run_concurrently(
        spark,
        lambda: samples_table.append(
            parse_scrapes(samples_table.lacking(scrapes, ["scrape_id"]))
        ),
        lambda: rejects_table.append(
            rejected_lines(rejects_table.lacking(scrapes, ["scrape_id"]))
        ),
    )
    return samples_table.read()


def store_dashboard(samples: DataFrame, folders: Folders) -> DataFrame:
    """Upsert the panel points computed from ``samples`` into ``dashboard``, and return that table.

    The table is partitioned by ``panel`` and UTC ``day``. A recomputed point replaces the stored
    one, and partitions without new points are not rewritten.
    """
    points = dashboard(samples).withColumn("day", to_utc_date(col("ts")))
    table = folders.table(samples.sparkSession, "dashboard", ["panel", "day"])
    if not table.version:
        return table.replace(points)
    points = materialize(points)
    return table.merge(points, points.drop("value"))
