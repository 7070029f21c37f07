"""Files and tables are replaced atomically, and writes are idempotent."""

import tracemalloc
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5

from foldcensus import filesystem, runtime, stores
from foldcensus.keys import path_to_key
from foldcensus.plans import hit_tables
from foldcensus.plans.monitoring import load_scrapes, store_dashboard
from foldcensus.queries import calls_sql, monitoring_sql
from foldcensus.sinks.objects import (
    group_lines_into_blocks,
    write_line_files,
    write_objects,
)
from foldcensus.sinks.table import Table
from foldcensus.sources.files import read_files
from foldcensus.sources.tables import read_table
from foldcensus.streaming.job import KeyedTable, RunningTotals
from tests.builders import read_tree, collect_sorted_rows, settings, write_tree
from tests.comparison import assert_same_rows, run_sql


@given(st.text("./%a\0é", max_size=300))
def test_join_location_prevents_path_traversal(key):
    segments = filesystem.join_location("root", key).split("/")
    assert segments[0] == "root"
    assert all(
        segment not in ("", ".", "..") and len(segment.encode()) <= 255
        for segment in segments
    )


@given(
    st.lists(st.sampled_from(["/", ".", "%", "%+", "%=", "%00", "\0", "a", "😀" * 70]))
)
def test_key_encoding_round_trips(parts):
    key = "".join(parts)
    path = filesystem.join_location("root", key).removeprefix("root/")
    assert path_to_key(path) == key
    assert all(len(segment.encode()) <= 255 for segment in path.split("/"))


def test_long_object_store_keys_are_unchanged():
    assert (
        filesystem.join_location("s3a://bucket", "y" * 264)
        == "s3a://bucket/" + "y" * 264
    )


@pytest.mark.parametrize("keys", [("p", "p/q", "p/q/r"), ("p/q/r", "p/q", "p")])
def test_file_and_folder_can_share_name(tmp_path, keys):
    for key in keys * 2:
        filesystem.write_key(str(tmp_path), key, lambda: [key.encode()])
    stored = sorted(
        (path_to_key(path), text) for path, text in read_tree(tmp_path).items()
    )
    assert stored == [(key, key) for key in sorted(keys)]


def test_session_storage_config_propagates_to_tasks(spark):
    def read_storage_config(rows):
        options = stores.get_s3_options(filesystem._STORES.settings(), "own")
        yield {"found": repr([options, filesystem.qualify_uri("/data/census/")])}

    # These are dummy credentials.
    storage_conf = {
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.own.access.key": "particular",
        "fs.s3a.secret.key": "made-up",
        "fs.defaultFS": "hdfs://names.example",
    }
    with settings(spark, storage_conf):
        task_config_df = runtime.map_rows(
            spark.range(1, numPartitions=1), read_storage_config, "found string"
        )
    expected = {
        "endpoint_override": "store.example:9000",
        "access_key": "particular",
        "secret_key": "made-up",
        "scheme": "http",
        "force_virtual_addressing": False,
    }
    assert task_config_df.first().found == repr(
        [expected, "hdfs://names.example/data/census"]
    )


@given(st.text("./%2Fa\0é ", max_size=12))
def test_dataset_folder_name_round_trips(organism):
    name = filesystem.format_dataset_folder("{organism}", organism)
    assert "/" not in name
    assert filesystem.dataset_of(name) == organism


def test_interrupted_write_keeps_old_file_and_removes_temp_file(tmp_path):
    filesystem.write_bytes(f"{tmp_path}/new/file.gz", b"old")
    with pytest.raises(KeyboardInterrupt), filesystem.replacing(
        f"{tmp_path}/new/file.gz"
    ) as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert read_tree(tmp_path) == {"new/file.gz": "old"}


@pytest.mark.parametrize("is_object_store", [False, True])
def test_remote_store_uses_literal_keys(tmp_path, monkeypatch, is_object_store):
    store = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    if is_object_store:
        store.create_dir("bucket/sub")
    else:
        monkeypatch.setattr(filesystem, "_OBJECT_STORES", ())
    monkeypatch.setattr(stores, "S3FileSystem", lambda **options: store)
    monkeypatch.setattr(filesystem, "_STORES", stores.StorageResolver({}))
    filesystem.write_bytes("s3a://bucket/sub/a b+%20?#.txt", b"text")
    assert read_tree(tmp_path) == {"bucket/sub/a b+%20?#.txt": "text"}
    entries = [entry[:3] for entry in filesystem.list_entries("s3a://bucket/sub/")]
    assert entries == [("a b+%20?#.txt", False, 4)]
    assert not list(filesystem.list_entries("s3a://bucket/absent"))


def test_retry_policy_makes_three_attempts_five_seconds_apart(monkeypatch):
    delays = []
    outcomes = iter([OSError(), OSError(), "done", *[OSError("for good")] * 3])
    monkeypatch.setattr(filesystem, "time", SimpleNamespace(sleep=delays.append))

    def flaky_write():
        if isinstance(outcome := next(outcomes), OSError):
            raise outcome
        return outcome

    assert filesystem.RetryPolicy().call(flaky_write) == "done"
    with pytest.raises(OSError, match="for good"):
        filesystem.RetryPolicy().call(flaky_write)
    assert delays == [5.0] * 4


def test_read_files_preserves_nested_keys_and_skips_hidden_files(spark, tmp_path):
    visible_files = {
        "a/b/c/d/x+y%20z é.pdb": "one\r\ntwo",
        "empty": "",
        "[a]*{b}:c.gz": "plain\n",
    }
    write_tree(
        tmp_path, {**visible_files, "_SUCCESS": "", "a/.draft": "", "_logs/run": ""}
    )
    assert (
        dict(collect_sorted_rows(read_files(spark, str(tmp_path)), "key", "content"))
        == visible_files
    )


def test_large_file_is_sorted_across_partitions(spark, tmp_path):
    line = md5(col("id").cast("string"))
    lines = spark.range(30_000).select(
        lit("long.csv").alias("object_key"), line.alias("position"), line.alias("line")
    )
    required_keys = spark.createDataFrame([("empty.csv",)], ["object_key"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert 4 <= group_lines_into_blocks(lines).count() < 10
        write_line_files(
            group_lines_into_blocks(lines), required_keys, str(tmp_path), "id"
        )
    expected = "\n".join(["id", *sorted(row.line for row in lines.collect()), ""])
    assert read_tree(tmp_path) == {"long.csv": expected, "empty.csv": "id\n"}


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("configured", "current", "is_kept"),
    [
        ("s3a://scratch", "s3a://scratch/app", True),
        ("/shared/", "hdfs://names/shared/app", True),
        ("/shared", "file:/tmp/elsewhere/app", False),
        ("/shared", None, False),
    ],
)
def test_configured_checkpoint_dir_takes_precedence(configured, current, is_kept):
    set_dir_calls = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: current, setCheckpointDir=set_dir_calls.append
    )
    conf = {runtime.CHECKPOINT_DIR_KEY: configured}
    runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
    assert set_dir_calls == ([] if is_kept else [configured])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    original_df = table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert table.read().count() == 3
    assert not table.unused_folders()
    assert table.replace(table.read().filter("id > 0")).count() == 2
    assert original_df.count() == 3
    assert len(table.unused_folders()) == 2


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 0, 1):
        table.append(spark.range(2), batch_id)
    assert (table.read().count(), table.read_newest().count(), table.version) == (
        4,
        2,
        2,
    )


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    keyed_table = KeyedTable(
        Table(spark, str(tmp_path)), ["id"], writes_per_compaction=2
    )
    for batch_id in range(4):
        keyed_table.upsert(
            spark.range(4 - batch_id).withColumn("value", lit(batch_id)), batch_id
        )
    assert collect_sorted_rows(keyed_table.read()) == [(0, 3), (1, 2), (2, 1), (3, 0)]
    assert collect_sorted_rows(
        Table(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(keyed_table.read())
    stored_df = spark.read.parquet(*keyed_table.read().inputFiles())
    # Batches 0 and 1 were compacted into four rows, and batches 2 and 3 into two.
    assert (stored_df.count(), keyed_table.table.read_newest().count()) == (4 + 2, 2)
    assert keyed_table.table.holds(3)


def test_running_totals_delete_only_their_own_old_versions(spark, tmp_path):
    increment_df = spark.range(1).withColumn("count", lit(1))
    RunningTotals(Table(spark, str(tmp_path)), ["id"]).add(increment_df, 0)
    totals = RunningTotals(Table(spark, str(tmp_path)), ["id"])
    for batch_id in range(1, 6):
        totals.add(increment_df, batch_id)
    assert collect_sorted_rows(totals.read()) == [(0, 6)]
    remaining_writes = sorted(
        path.name.partition("-")[0] for path in (tmp_path / "_data").iterdir()
    )
    assert remaining_writes == ["write=1", "write=5", "write=6"]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"])
    schema = "part string, key int, value int"
    initial_rows = [("007", 1, 1), ("a b", 1, 1), ("a b", 2, 2), ("gone", 1, 1)]
    original_files = table.replace(
        spark.createDataFrame(initial_rows, schema)
    ).inputFiles()
    replaced_keys = spark.createDataFrame(
        [("a b", 1), ("gone", 1)], "part string, key int"
    )
    merged = table.merge(spark.createDataFrame([("a b", 1, 9)], schema), replaced_keys)
    assert collect_sorted_rows(merged) == [("007", 1, 1), ("a b", 1, 9), ("a b", 2, 2)]
    assert [
        "part=007" in name for name in set(original_files) & set(merged.inputFiles())
    ] == [True]
    assert table.merge(merged.limit(0), merged.drop("value")).isEmpty()


def test_merge_rerun_is_idempotent(spark, awkward_tables, folders, tmp_path):
    hits = read_table(spark, awkward_tables, "search_hits")
    calls = read_table(spark, awkward_tables, "tool_calls")
    hit_tables.refresh_summaries(hits, calls, folders)
    summaries = read_tree(tmp_path / "summaries")
    expected = run_sql(awkward_tables, calls_sql.MERGE_RERUN_HITS)
    for _ in range(2):
        merged = hit_tables.merge_rerun(
            hit_tables.get_or_create_hit_table(hits, folders), calls
        )
        assert_same_rows(merged.select(*expected.column_names), expected)
    changes = hit_tables.refresh_summaries(merged, calls, folders)
    assert changes.filter("removed != added").isEmpty()
    assert read_tree(tmp_path / "summaries") == summaries


def test_load_scrapes_is_idempotent(spark, awkward_tables, folders):
    scrapes = read_table(spark, awkward_tables, "metric_scrapes")
    for batch_df in (scrapes.filter("scrape_id < 9"), scrapes, scrapes):
        samples = load_scrapes(batch_df, folders)
    assert_same_rows(
        samples, run_sql(awkward_tables, monitoring_sql.LOAD_METRIC_SCRAPES)
    )
    rejected_rows = collect_sorted_rows(folders.table(spark, "rejected_lines").read())
    assert len(rejected_rows) == len(set(rejected_rows))
    assert {row[-1] for row in rejected_rows} == {"no_body", "malformed_line"}


def test_dashboard_rerun_upserts_points(spark, awkward_tables, folders):
    samples = read_table(spark, awkward_tables, "metric_samples")
    rerun_samples = samples.filter("instance = 'node1:9100' AND metric LIKE 'node%'")
    stale_samples = rerun_samples.withColumn("value", col("value") * 2 + 1)
    for batch_df in (stale_samples, samples, rerun_samples):
        panels = store_dashboard(batch_df, folders)
    assert_same_rows(
        panels.drop("day"), run_sql(awkward_tables, monitoring_sql.MONITOR_DASHBOARD)
    )


def test_write_objects_does_not_copy_entire_batch(spark, tmp_path, monkeypatch):
    peak_bytes = []

    def write_with_memory_tracing(rows, write):
        batches = rows.toArrow().combine_chunks().to_batches()
        tracemalloc.start()
        try:
            write(iter(batches))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(
        "foldcensus.sinks.objects._for_each_partition", write_with_memory_tracing
    )
    columns = (
        "'a' AS organism",
        "string(id) AS object_key",
        "repeat('x', 100000) AS content",
    )
    write_objects(spark.range(301).selectExpr(*columns), str(tmp_path))
    assert [file.stat().st_size for file in tmp_path.iterdir()] == [100_000] * 301
    assert peak_bytes[0] < 10_000_000
