"""Parse metric scrapes in the Prometheus text exposition format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    min_by,
    posexplode_outer,
    regexp_extract,
    split,
    substring_index,
    when,
)

from foldcensus.functions.numbers import DECIMAL_PATTERN, finite_or_null

_SAMPLE_LINE_PATTERN = (
    rf"(?s)\A[a-zA-Z_:][a-zA-Z0-9_:]*+(?:\{{.*\}})? (?:{DECIMAL_PATTERN}|NaN|[+-]Inf)\z"
)


def _explode_body_lines(scrapes: DataFrame) -> DataFrame:
    """Return one row per non-empty, non-comment line. A null body yields one null line."""
    line = col("line")
    return scrapes.select(
        "scrape_id",
        "instance",
        col("scraped_at").alias("ts"),
        posexplode_outer(split("body", "\n")).alias("position", "line"),
    ).filter(line.isNull() | ((line != "") & ~line.startswith("#")))


def parse_scrapes(scrapes: DataFrame) -> DataFrame:
    """Return one sample per scrape and series, keeping the first value of a duplicated series."""
    line = col("line")
    metric = substring_index(substring_index(line, "{", 1), " ", 1)
    value = finite_or_null(substring_index(line, " ", -1).try_cast("double"))
    return (
        _explode_body_lines(scrapes)
        .filter(line.rlike(_SAMPLE_LINE_PATTERN))
        .groupBy(
            "scrape_id",
            metric.alias("metric"),
            regexp_extract(line, r"(?s)\A[^{]*+\{(.*)\}", 1).alias("label_text"),
            "instance",
            "ts",
        )
        .agg(min_by(value, "position").alias("value"))
    )


def rejected_lines(scrapes: DataFrame) -> DataFrame:
    """Return malformed lines and scrapes with no body, deduplicated, with a ``reject_reason``."""
    line = col("line")
    reason = when(line.isNull(), "no_body").otherwise("malformed_line")
    return (
        _explode_body_lines(scrapes)
        .filter(line.isNull() | ~line.rlike(_SAMPLE_LINE_PATTERN))
        .withColumns({"line_no": col("position") + 1, "reject_reason": reason})
        .drop("position")
        .distinct()
    )
