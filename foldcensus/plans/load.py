"""Load archives into the datasets' input folders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldcensus.operators.joins import broadcast_if_small, semi_join_with_pushdown
from foldcensus.plans.folders import Folders
from foldcensus.runtime import checkpoint, materialize
from foldcensus.sinks.objects import write_objects
from foldcensus.sources.archives import (
    ARCHIVE_KEY,
    MEMBER_KEY,
    gunzipped,
    read_members,
    get_latest_members,
)

LEDGER = "archive_members"


def load_archives(archives: DataFrame, folders: Folders) -> DataFrame:
    """Extract archives, given by ``content`` or ``path``, and return every object loaded so far.

    The ``archive_members`` table records each archive and member, with a ``reject_reason`` if it
    was rejected. The table is written after the files, so a restart skips only fully loaded
    archives. A late-arriving older archive does not overwrite files from a newer one.
    """
    spark = archives.sparkSession
    ledger = folders.table(spark, LEDGER)
    if ledger.version:
        pending = checkpoint(ledger.lacking(archives.select(*ARCHIVE_KEY), ARCHIVE_KEY))
        if pending.isEmpty():
            return get_latest_members(ledger.read())
        archives = semi_join_with_pushdown(archives, pending, "archive_id")

    members = materialize(read_members(archives))
    ledger_rows = members.drop("gzipped")
    valid_members = members.filter(col("content_md5").isNotNull())
    latest_members = get_latest_members(ledger.together_with(ledger_rows))
    # Superseded members are usually few, so a broadcast anti-join avoids shuffling the rest.
    superseded = checkpoint(
        valid_members.select(*MEMBER_KEY).join(
            latest_members, list(MEMBER_KEY), "left_anti"
        )
    )
    members_to_write = valid_members.join(
        broadcast_if_small(superseded), list(MEMBER_KEY), "left_anti"
    )
    objects = members_to_write.withColumnRenamed("gzipped", "content")
    write_objects(objects, folders.inputs, decode=gunzipped)
    ledger.append(ledger_rows)
    return get_latest_members(ledger.read())
