"""Tests that samples, sketches and trained models stay within their error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, lit

from foldcensus.models.domain_class import ClassModel
from foldcensus.models.tool_runtime import RuntimeModel
from foldcensus.operators.families import (
    build_daily_reach_sketches,
    estimate_reach_from_sketches,
)
from foldcensus.operators.sampling import exact_share_sample, spot_sample
from foldcensus.queries import embeddings_sql, families, learning, proteins, validation
from foldcensus.queries.annotation_sql import STRUCTURE_FILES
from foldcensus.queries.families_sql import FAMILY_PROFILE
from foldcensus.queries.proteins_sql import PROTEIN_MEAN_PLDDT
from foldcensus.queries.shared_sql import CLASSIFIED_HITS
from foldcensus.queries.validation_sql import OBJECTS
from foldcensus.sources.tables import read_table
from foldcensus.vectors.embeddings import filter_valid_embeddings
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql


def run_sql_by_organism(data_dir, sql):
    return dict(list(run_sql(data_dir, sql).to_pandas().groupby("organism")))


def get_scored_proteins(data_dir):
    return run_sql_by_organism(
        data_dir, f"FROM ({PROTEIN_MEAN_PLDDT}) WHERE mean_plddt IS NOT NULL"
    )


def check_spot_sample(sample_pdf, candidates, id_col, count_col):
    assert set(sample_pdf.organism) == set(candidates)
    for organism, group in sample_pdf.groupby("organism"):
        n = len(candidates[organism])
        assert sorted(group.draw_no) == list(range(1, min(math.ceil(n / 10), 8) + 1))
        assert set(group[count_col]) == {n}
        assert len(set(group[id_col]) & set(candidates[organism][id_col])) == len(group)


def test_spot_sample_of_inputs(spark, data_dir):
    inputs = run_sql_by_organism(data_dir, f"FROM {OBJECTS} WHERE kind = 'input'")
    sample_pdf = validation.spot_sample_inputs(spark, data_dir).toPandas()
    check_spot_sample(sample_pdf, inputs, "id", "n_inputs")


def test_recheck_runs_tool_on_inputs_without_search_output(spark, data_dir):
    candidates_sql = f"""
        SELECT organism, path,
               CASE WHEN is_whole THEN len(regexp_extract_all(content, '(?m)^ATOM')) // 50 END AS n
        FROM {STRUCTURE_FILES} JOIN dataset_configs USING (organism)
        WHERE starts_with(path, 's3a://' || input_bucket || '/')
          AND 's3a://' || output_bucket || path[len(input_bucket) + 7:-5] || '_search.tsv'
              NOT IN (SELECT path FROM bucket_objects)
    """
    rechecks = validation.recheck_missing_hits(spark, data_dir).toArrow()
    check_spot_sample(
        rechecks.to_pandas(),
        run_sql_by_organism(data_dir, candidates_sql),
        "path",
        "n_candidates",
    )
    n_hits = {
        row["path"]: row["n"] for row in run_sql(data_dir, candidates_sql).to_pylist()
    }
    for row in rechecks.to_pylist():
        assert (row["n_hits"], row["ok"]) == (
            n_hits[row["path"]],
            n_hits[row["path"]] == 0,
        )


@pytest.mark.parametrize("draw", [spot_sample, exact_share_sample])
def test_sampling_is_uniform_and_deterministic_for_a_seed(spark, draw):
    df = spark.range(12_000).selectExpr(
        "string(id div 30) AS organism", "id % 30 AS id"
    )
    sample = collect_sorted_rows(draw(df, "id"), "organism", "id")
    sample_counts = Counter(row_id for _, row_id in sample)
    assert len(sample) == 1200
    assert all(15 <= sample_counts[row_id] <= 65 for row_id in range(30))
    assert (
        collect_sorted_rows(draw(df.repartition(7), "id"), "organism", "id") == sample
    )
    assert collect_sorted_rows(draw(df, "id", seed=1), "organism", "id") != sample


def test_estimates_match_saved_ten_percent_sample(spark, data_dir, folders, tmp_path):
    scored_proteins = get_scored_proteins(data_dir)
    estimates = proteins.estimate_stats_from_sample(
        spark, data_dir, str(tmp_path)
    ).collect()
    sample_pdf = folders.table(spark, "sampled_proteins").read().toPandas()
    assert sorted(row.organism for row in estimates) == sorted(scored_proteins)
    for row in estimates:
        means = scored_proteins[row.organism].set_index("protein_id").mean_plddt
        sampled_ids = sample_pdf.protein_id[
            sample_pdf.organism == row.organism
        ].unique()
        assert row.n_proteins == len(means)
        assert row.n_sampled == len(sampled_ids) == math.ceil(len(means) / 10)
        assert row.est_mean == pytest.approx(means[sampled_ids].mean())


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    scored_proteins = get_scored_proteins(data_dir)
    estimates = proteins.approx_plddt_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(scored_proteins)
    for row in estimates:
        means = scored_proteins[row.organism].mean_plddt
        assert row.n_proteins == len(means)
        assert 100 * np.mean(means < row.plddt - 1e-6) <= row.percentile + 1
        assert 100 * np.mean(means <= row.plddt + 1e-6) >= row.percentile - 1


def test_approx_family_reach_is_close_to_exact_count(spark, data_dir):
    exact_rows = run_sql(data_dir, FAMILY_PROFILE).to_pylist()
    assert {
        row[0]: row[1:]
        for row in families.approx_family_reach(spark, data_dir).collect()
    } == {
        row["cath_code"]: (
            row["n_hits"],
            pytest.approx(row["n_proteins"], rel=0.05, abs=2),
        )
        for row in exact_rows
    }


def test_sketches_have_bounded_size_and_deduplicate_proteins_across_days(spark):
    hits_df = spark.range(300_000).selectExpr(
        "'1.10' AS cath_id",
        "string(id % 2) AS organism",
        "string(id % 100000 div 2) AS protein_id",
        "timestamp_seconds(id) AS written_at",
    )
    sketches_df = build_daily_reach_sketches(hits_df)
    assert [len(row.proteins) for row in sketches_df.collect()] == [2**14 + 40] * 4
    assert estimate_reach_from_sketches(
        sketches_df
    ).first().approx_proteins == pytest.approx(100_000, rel=0.03)


def build_split_sql(id_col, label_col):
    return f"""CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN {id_col} % 5 = 0 THEN 'test'
                    ELSE 'train' END AS split"""


def test_class_model_is_fitted_on_training_split(spark, data_dir, folders, tmp_path):
    labels_sql = f"""
        SELECT domain_id, {build_split_sql("domain_id", "true_class")}, true_class
        FROM {embeddings_sql.usable_embeddings_sql("domain_vectors")} LEFT JOIN (
            SELECT organism, query, split_part(arg_min(cath_id, hit_id), '.', 1) AS true_class
            FROM {CLASSIFIED_HITS} GROUP BY ALL
        ) USING (organism, query)
    """
    predictions_df = learning.learn_domain_class(spark, data_dir, str(tmp_path))
    assert_same_rows(
        predictions_df.drop("predicted_class"), run_sql(data_dir, labels_sql)
    )
    pdf = predictions_df.toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert set(pdf.predicted_class) <= set(train.true_class)
    is_correct = test.predicted_class == test.true_class
    if len(train) >= 500:
        assert (
            1 - is_correct.mean()
            <= np.mean(test.true_class != train.true_class.mode()[0]) / 4
        )
    accuracy_rows = collect_sorted_rows(
        folders.table(spark, "class_accuracy").read(), "true_class", "accuracy"
    )
    assert dict(accuracy_rows) == pytest.approx(
        is_correct.groupby(test.true_class).mean().to_dict()
    )

    model = ClassModel.from_rows(folders.table(spark, "class_model").read())
    domains_df = filter_valid_embeddings(
        read_table(spark, data_dir, "domain_vectors")
    ).select("domain_id", "embedding")
    assert_same_rows(
        model.predict(domains_df), predictions_df.select("domain_id", "predicted_class")
    )


def test_runtime_model_is_fitted_on_training_split(spark, data_dir, folders, tmp_path):
    labels_sql = f"""
        SELECT DISTINCT segment_id, {build_split_sql("segment_id", "seconds")}, seconds AS runtime_s
        FROM (
            SELECT *, CASE WHEN isfinite(runtime_s) AND runtime_s > 0 THEN runtime_s END AS seconds
            FROM segment_rows WHERE nres > 0
        )
    """
    predictions_df = learning.learn_tool_runtime(spark, data_dir, str(tmp_path))
    assert_same_rows(predictions_df.drop("predicted_s"), run_sql(data_dir, labels_sql))
    pdf = predictions_df.toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert pdf.predicted_s.between(0, math.inf, inclusive="neither").all()
    mae = (test.predicted_s - test.runtime_s).abs().mean()
    reported_errors = folders.table(spark, "runtime_errors").read().first()
    assert reported_errors.model_error_s == pytest.approx(mae)
    if len(train) >= 500:
        assert mae <= 0.6 * (train.runtime_s.median() - test.runtime_s).abs().mean()

    model = RuntimeModel.from_rows(folders.table(spark, "runtime_model").read())
    segments_df = read_table(spark, data_dir, "segment_rows").where("nres > 0")
    recomputed_df = segments_df.select(
        "segment_id", model.seconds("nres").alias("predicted_s")
    ).distinct()
    assert_same_rows(recomputed_df, predictions_df.select("segment_id", "predicted_s"))


def test_predictions_are_null_without_training_rows(spark):
    examples_df = spark.range(3).select(
        lit("test").alias("split"),
        lit("1").alias("true_class"),
        array_repeat(lit(1.0).cast("float"), 64).alias("embedding"),
        lit(100).alias("nres"),
        lit(2.0).alias("runtime_s"),
    )
    class_model = ClassModel.from_rows(ClassModel.fit(examples_df).to_rows(spark))
    runtime_model = RuntimeModel.from_rows(RuntimeModel.fit(examples_df).to_rows(spark))
    predictions_df = class_model.predict(examples_df).select(
        "predicted_class", runtime_model.seconds("nres")
    )
    assert collect_sorted_rows(predictions_df) == [(None, None)] * 3
