"""A completed job keeps its final result on shared storage and deletes its intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import corpus_pipeline
from foldcensus.llm.steps import stored, materialize_result
from foldcensus.runtime import get_shared_folder
from tests.llm.corpus import documents


def list_materialized_dirs(spark) -> set[Path]:
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    return {file.parent for file in shared_dir.rglob("*.parquet")}


def test_pipeline_keeps_only_latest_result(spark, tmp_path, monkeypatch):
    spark.range(3).write.parquet(str(tmp_path / "documents.parquet"))
    initial_dirs = list_materialized_dirs(spark)
    new_dir_counts = []

    def stage(spark, docs, data_dir):
        new_dir_counts.append(len(list_materialized_dirs(spark) - initial_dirs))
        return stored(docs).selectExpr("id + 1 as id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("add_one", stage)] * 3)
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == [
        (3,),
        (4,),
        (5,),
    ]
    assert new_dir_counts == [0, 1, 1]


def test_cleanup_preserves_job_input_and_results_of_other_threads(spark):
    input_df = stored(spark.range(2))
    other_thread_dfs = []

    def job():
        with ThreadPoolExecutor(1) as pool:
            other_thread_dfs.append(pool.submit(stored, spark.range(5)).result())
        return stored(input_df)

    result_df = materialize_result(spark, job)
    assert [df.count() for df in (result_df, input_df, *other_thread_dfs)] == [2, 2, 5]
