"""Read and upsert the confidence statistics CSV shared by all datasets.

Users add their own columns and rows to the file, so an upsert changes only the two statistics
columns of the matching datasets. Concurrent writers are not supported.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from foldcensus.conventions import STATISTICS_FILE, STATISTICS_HEADER
from foldcensus.filesystem import RetryPolicy, join_location, exists, qualify_uri
from foldcensus.functions.delimited import format_csv_line
from foldcensus.runtime import checkpoint
from foldcensus.sinks.objects import write_line_files

_VALUES = ("mean_plddt", "plddt_std")
_TITLES = dict(zip(("organism", *_VALUES), STATISTICS_HEADER))
_ROW_NO = "_row_no"
_READ_RETRY = RetryPolicy(
    pause_seconds=1.0, errors=(OSError, Py4JJavaError, PySparkException)
)


def _quoted_col(name: str) -> Column:
    """Return a column reference for a name that may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def _format_header_cell(name: str) -> str:
    header = _TITLES.get(name, name)
    needs_quotes = any(char in header for char in ',"\r\n')
    return '"' + header.replace('"', '""') + '"' if needs_quotes else header


def _read_cells(
    spark: SparkSession, folder: str, file_name: str = STATISTICS_FILE
) -> DataFrame:
    """Read a snapshot of the file as string columns, plus an ID that preserves row order."""
    location = join_location(qualify_uri(folder), file_name)
    if not exists(location):
        columns = [lit(None).cast("string").alias(name) for name in _TITLES]
        return spark.range(1).select(*columns, col("id").alias(_ROW_NO)).limit(0)
    # With a custom nullValue, unquoted empty fields stay null but quoted ones are empty strings.
    raw_df = spark.read.csv(
        location,
        header=True,
        multiLine=True,
        escape='"',
        nullValue="\0",
        mode="FAILFAST",
    )
    if missing_columns := [
        header for header in STATISTICS_HEADER if header not in raw_df.columns
    ]:
        raise ValueError(f"{location} lacks the columns {missing_columns}")
    raw_df = raw_df.withColumnsRenamed(
        {header: name for name, header in _TITLES.items()}
    )
    return checkpoint(raw_df.withColumn(_ROW_NO, monotonically_increasing_id()))


def _cast_cells(df: DataFrame) -> DataFrame:
    numeric_columns = {name: col(name).try_cast("double") for name in _VALUES}
    return df.drop(_ROW_NO).withColumns(numeric_columns)


def _write_cells(df: DataFrame, folder: str, file_name: str = STATISTICS_FILE) -> None:
    """Overwrite the file. Existing rows keep their order; new rows follow, sorted by organism."""
    column_names = [name for name in df.columns if name != _ROW_NO]
    key = lit(file_name).alias("object_key")
    lines = df.select(
        key,
        struct(col(_ROW_NO).isNull(), _ROW_NO, "organism").alias("position"),
        format_csv_line(*map(_quoted_col, column_names)).alias("line"),
    )
    required_files = df.sparkSession.range(1, numPartitions=1).select(key)
    write_line_files(
        lines, required_files, folder, ",".join(map(_format_header_cell, column_names))
    )


def read_statistics(
    spark: SparkSession, folder: str, retry: RetryPolicy = _READ_RETRY
) -> DataFrame:
    """Read the file as ``organism, mean_plddt, plddt_std`` plus any extra columns.

    A missing file yields an empty DataFrame. Read errors are raised, by default after three
    attempts.
    """
    return _cast_cells(retry.call(_read_cells, spark, folder))


def initialize_statistics(df: DataFrame, folder: str) -> None:
    """Create the file from ``df`` if it does not already exist."""
    if not exists(f"{folder}/{STATISTICS_FILE}"):
        _write_cells(df.withColumn(_ROW_NO, monotonically_increasing_id()), folder)


def upsert_statistics(
    updates: DataFrame,
    folder: str,
    retry: RetryPolicy = _READ_RETRY,
    file_name: str = STATISTICS_FILE,
) -> DataFrame:
    """Upsert one ``organism, mean_plddt, plddt_std`` row per dataset into the file.

    Both values are overwritten in every matching row, even with nulls; new datasets are inserted.
    The file is replaced atomically. Returns the rows of the updated file.
    """
    current = retry.call(_read_cells, updates.sparkSession, folder, file_name)
    values = first(struct(*(col(name).cast("string").alias(name) for name in _VALUES)))
    duplicate_error = raise_error(concat(lit("more than one update for "), "organism"))
    validated_updates = updates.groupBy("organism").agg(
        when(count("*") == 1, values).otherwise(duplicate_error).alias("_update")
    )
    update = col("_update")
    merged = checkpoint(
        current.join(validated_updates, "organism", "full_outer")
        .withColumns(
            {
                name: when(update.isNull(), col(name)).otherwise(update[name])
                for name in _VALUES
            }
        )
        .select(*map(_quoted_col, current.columns))
    )
    _write_cells(merged, folder, file_name)
    return _cast_cells(merged)
