"""Build an inventory of each dataset's inputs and outputs from object names alone.

*Objects* are rows of ``organism, id, kind, size_bytes, modified_at``, where ``kind`` is ``input``,
``segment``, ``search`` or ``parsed``. An object may be listed more than once; its current row is
the latest one, with ties broken by largest size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    endswith,
    explode,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    struct,
    substr,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from foldcensus.conventions import INPUT_SUFFIX, OUTPUT_SUFFIXES
from foldcensus.functions.names import bucket_root
from foldcensus.functions.numbers import sum_or_zero

INPUT_KIND = "input"
OUTPUT_KINDS = tuple(OUTPUT_SUFFIXES)
FAILING_VERDICTS = ("missing_segments", "inconsistent")


def _classify_objects(
    df: DataFrame, name_col: str, id_start: Column, is_input: Column
) -> DataFrame:
    """Classify objects by the suffix of ``name_col``; the id begins at position ``id_start``."""
    kind = when(is_input, when(endswith(name_col, lit(INPUT_SUFFIX)), INPUT_KIND))
    for output_kind, suffix in OUTPUT_SUFFIXES.items():
        kind = kind.when(endswith(name_col, lit(suffix)), output_kind)
    suffixes = {INPUT_KIND: INPUT_SUFFIX, **OUTPUT_SUFFIXES}
    suffix_lengths = map_from_arrays(
        lit(list(suffixes)), lit(list(map(len, suffixes.values())))
    )
    protein_id = substr(
        left(name_col, length(name_col) - suffix_lengths[col("kind")]), id_start
    )
    return (
        df.withColumn("kind", kind)
        .filter("kind IS NOT NULL")
        .select("organism", protein_id.alias("id"), "kind", "size_bytes", "modified_at")
    )


def classify_bucket_objects(listing: DataFrame, configs: DataFrame) -> DataFrame:
    """Classify the objects in a batch or streaming listing of ``path, size_bytes, modified_at``.

    Objects in a shared bucket are returned once per dataset.
    """
    root_structs = array(
        struct(bucket_root("input_bucket").alias("root"), lit(True).alias("is_input")),
        struct(
            bucket_root("output_bucket").alias("root"), lit(False).alias("is_input")
        ),
    )
    path, root = col("path"), col("root")
    roots = configs.select("organism", inline(root_structs))
    same_bucket = substring_index(path, "/", 3) == substring_index(root, "/", 3)
    joined = listing.join(roots, same_bucket & path.startswith(root))
    return _classify_objects(joined, "path", length(root) + 1, col("is_input"))


def classify_folder_objects(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Classify the objects in listings of the datasets' input and output folders."""
    input_objects = _classify_objects(inputs, "key", lit(1), lit(True))
    return input_objects.unionByName(classify_folder_outputs(outputs))


def classify_folder_outputs(outputs: DataFrame) -> DataFrame:
    """Classify the objects in a listing of the datasets' output folders."""
    return _classify_objects(outputs, "key", lit(1), lit(False))


def _object_state() -> Column:
    return struct("modified_at", "size_bytes")


def find_lost_outputs(objects: DataFrame) -> DataFrame:
    """Return the inputs that have missing or empty outputs.

    ``lost`` lists the affected output kinds and ``input_at`` is the input's modification time.
    ``lists_hits`` is true if a search file or a report is listed, even an empty one.
    """

    def latest_state(kind: str) -> Column:
        return F.max(when(col("kind") == kind, _object_state()))

    lost_kinds = (
        when(zeroifnull(latest_state(kind)["size_bytes"]) == 0, kind)
        for kind in OUTPUT_KINDS
    )
    return (
        objects.groupBy("organism", col("id").alias("protein_id"))
        .agg(
            latest_state(INPUT_KIND)["modified_at"].alias("input_at"),
            array_compact(array(*lost_kinds)).alias("lost"),
            bool_or(col("kind").isin("search", "parsed")).alias("lists_hits"),
        )
        .filter("input_at IS NOT NULL AND size(lost) > 0")
    )


def manifest(objects: DataFrame) -> DataFrame:
    """Deduplicate the outputs, keeping the current row of each."""
    return (
        objects.filter(col("kind") != INPUT_KIND)
        .groupBy("organism", "id", "kind")
        .agg(F.max(_object_state()).alias("current"))
        .select("organism", "id", "kind", "current.size_bytes", "current.modified_at")
    )


def summarize_outputs(outputs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count a manifest's outputs, empty outputs and bytes per dataset and kind, zeros included."""
    dataset_kinds = datasets.select(
        "organism", explode(lit(list(OUTPUT_KINDS))).alias("kind")
    )
    return (
        outputs.unionByName(dataset_kinds, allowMissingColumns=True)
        .groupBy("organism", "kind")
        .agg(
            count("size_bytes").alias("n_objects"),
            count_if(col("size_bytes") == 0).alias("n_empty"),
            sum_or_zero("size_bytes").alias("total_bytes"),
        )
    )


def recommend_partitions(
    objects: DataFrame, configs: DataFrame, default_partitions: int, files_per_task: int
) -> DataFrame:
    """Compute each dataset's inputs per configured partition and its required partition count."""
    inputs = objects.filter(col("kind") == INPUT_KIND)
    input_counts = inputs.groupBy("organism").agg(
        count_distinct("id").alias("n_inputs")
    )
    partitions_needed = ceil(col("n_inputs") / files_per_task)
    return (
        configs.join(input_counts, "organism", "left")
        .fillna({"n_inputs": 0, "n_partitions": default_partitions})
        .select(
            "organism",
            "n_inputs",
            "n_partitions",
            try_divide("n_inputs", "n_partitions").alias("files_per_partition"),
            partitions_needed.alias("partitions_needed"),
            (partitions_needed > col("n_partitions")).alias("is_too_coarse"),
        )
    )


def aggregate_presence(objects: DataFrame) -> DataFrame:
    """Pivot the latest modification times into ``{kind}_at`` columns per dataset and id.

    A column is null if there is no object of that kind. All completeness checks read this one
    aggregate instead of joining inputs to each output kind.
    """
    return objects.groupBy("organism", "id").agg(
        *(
            F.max(when(col("kind") == kind, col("modified_at"))).alias(f"{kind}_at")
            for kind in (INPUT_KIND, *OUTPUT_KINDS)
        )
    )


def has_kind(kind: str) -> Column:
    """Return whether a row of :func:`aggregate_presence` has an object of this kind."""
    return col(f"{kind}_at").isNotNull()


def _is_missing_kind(kind: str) -> Column:
    return has_kind(INPUT_KIND) & ~has_kind(kind)


def find_missing_outputs(presence: DataFrame) -> DataFrame:
    """Return ``organism, id, kind`` for each missing output of an input."""
    missing_kinds = array(
        *(when(_is_missing_kind(kind), kind) for kind in OUTPUT_KINDS)
    )
    exploded = presence.select("organism", "id", explode(missing_kinds).alias("kind"))
    return exploded.filter(col("kind").isNotNull())


def verdicts(presence: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count each dataset's objects and missing outputs by kind, and add a completeness verdict.

    Every input must have a segment file. A protein without hits is expected to have neither a
    search nor a parsed file, so equal missing counts call for a spot check rather than a failure.
    """
    missing_segment, missing_search, missing_parsed = (
        col(f"missing_{kind}") for kind in OUTPUT_KINDS
    )
    verdict = (
        when(missing_segment > 0, "missing_segments")
        .when(missing_search != missing_parsed, "inconsistent")
        .when(missing_search > 0, "needs_recheck")
        .otherwise("complete")
    )
    return (
        presence.unionByName(datasets.select("organism"), allowMissingColumns=True)
        .groupBy("organism")
        .agg(
            count_if(has_kind(INPUT_KIND)).alias("n_inputs"),
            *(count_if(has_kind(kind)).alias(f"n_{kind}") for kind in OUTPUT_KINDS),
            *(
                count_if(_is_missing_kind(kind)).alias(f"missing_{kind}")
                for kind in OUTPUT_KINDS
            ),
        )
        .withColumn("verdict", verdict)
    )


def find_invalid_outputs(objects: DataFrame) -> DataFrame:
    """Return outputs that are ``orphan`` (no input), ``stale`` (input is newer) or ``empty``."""

    def latest_state(kind: str) -> Column:
        return F.max(when(col("kind") == kind, _object_state()))

    states_by_kind = map_from_arrays(
        lit(list(OUTPUT_KINDS)), array(*map(latest_state, OUTPUT_KINDS))
    )
    source, output = col("source"), col("output")
    problem = (
        when(source.isNull(), "orphan")
        .when(source["modified_at"] > output["modified_at"], "stale")
        .when(output["size_bytes"] == 0, "empty")
    )
    return (
        objects.groupBy("organism", "id")
        .agg(latest_state(INPUT_KIND).alias("source"), states_by_kind.alias("outputs"))
        .select("organism", "id", "source", explode("outputs").alias("kind", "output"))
        .filter(output.isNotNull() & problem.isNotNull())
        .select("organism", "id", "kind", problem.alias("problem"))
    )
