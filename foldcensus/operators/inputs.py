"""Select the input structure files and derive their protein ids.

Each file holds one protein. Its id is the path relative to the dataset's input folder, without the
suffix, so sub-folders are preserved in the id and in output file names.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, substring_index, when

from foldcensus.conventions import INPUT_SUFFIX, PROTEIN_KEY
from foldcensus.functions.names import (
    bucket_root,
    extract_object_key,
    strip_prefix,
    strip_suffix,
)
from foldcensus.operators.joins import broadcast_if_small
from foldcensus.runtime import checkpoint


def filter_structure_files(files: DataFrame) -> DataFrame:
    """Return the rows whose ``path`` ends with the input suffix."""
    return files.filter(col("path").endswith(INPUT_SUFFIX))


def get_bucket_inputs(files: DataFrame) -> DataFrame:
    """Return inputs with ``protein_id``, treating each path's bucket as its input folder."""
    protein_id = strip_suffix(extract_object_key("path"), INPUT_SUFFIX)
    return filter_structure_files(files).withColumn("protein_id", protein_id)


def disambiguate_protein_ids(inputs: DataFrame) -> DataFrame:
    """Use the full path as the id for files whose ids collide across buckets within a dataset."""
    duplicate_ids = checkpoint(inputs.groupBy(*PROTEIN_KEY).count().filter("count > 1"))
    full_path_id = when(col("count") > 1, strip_suffix(col("path"), INPUT_SUFFIX))
    joined = inputs.join(broadcast_if_small(duplicate_ids), list(PROTEIN_KEY), "left")
    return joined.withColumn("protein_id", coalesce(full_path_id, "protein_id")).drop(
        "count"
    )


def filter_inputs_by_bucket(files: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the inputs in each dataset's input bucket, once per dataset if a bucket is shared."""
    path, root = col("path"), col("input_root")
    roots = configs.select("organism", bucket_root("input_bucket").alias("input_root"))
    same_bucket = substring_index(path, "/", 3) == substring_index(root, "/", 3)
    return (
        filter_structure_files(files.drop("organism"))
        .join(roots, same_bucket & path.startswith(root))
        .withColumn("protein_id", strip_suffix(strip_prefix(path, root), INPUT_SUFFIX))
        .drop("input_root")
    )


def get_inputs_from_listing(listing: DataFrame) -> DataFrame:
    """Return inputs with ``protein_id`` from a listing of input folders."""
    protein_id = strip_suffix(col("key"), INPUT_SUFFIX)
    return filter_structure_files(listing).withColumn("protein_id", protein_id)


def get_configured_inputs(files: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the inputs of configured datasets, with ``protein_id`` and ``in_input_bucket``.

    A file from another bucket keeps its full path as its id to avoid id collisions.
    """
    path, root = col("path"), col("input_root")
    roots = configs.select("organism", bucket_root("input_bucket").alias("input_root"))
    return (
        filter_structure_files(files)
        .join(roots, "organism")
        .withColumn("protein_id", strip_suffix(strip_prefix(path, root), INPUT_SUFFIX))
        .withColumn("in_input_bucket", path.startswith(root))
        .drop("input_root")
    )
