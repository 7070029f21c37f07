"""Code paths specific to large or skewed data return the same results with balanced plans."""

from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import unix_seconds

from foldcensus.operators import comparisons, domains
from foldcensus.operators.components import (
    connected_components,
    group_linked_proteins,
    label_components,
)
from foldcensus.operators.families import summarize_hits
from foldcensus.operators.hits import filter_classified_hits
from foldcensus.operators.joins import broadcast_if_small, skew_join
from foldcensus.operators.rates import RateWindows, compute_windowed_rates
from foldcensus.queries import families_sql, monitoring, proteins, validation
from foldcensus.queries.shared_sql import HITS
from foldcensus.sources.files import list_files, create_datasets_df
from foldcensus.sources.tables import SCHEMAS, read_table
from tests.builders import (
    at,
    find_connected_components,
    collect_sorted_rows,
    settings,
    write_tree,
)
from tests.comparison import assert_same_rows, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, plan_of):
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup = facts.groupBy("key").count()
    aggressive_skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | aggressive_skew_conf):
        plain_join_df = facts.join(lookup, "key")
        skew_join_df = skew_join(facts, lookup, ["key"])
        assert skew_join_df.toArrow().sort_by("id") == plain_join_df.toArrow().sort_by(
            "id"
        )
        assert "skew=true" in plan_of(skew_join_df)
        assert "skew=true" not in plan_of(plain_join_df)


def test_broadcast_if_small_respects_row_limit(spark, plan_of):
    with settings(spark, NO_BROADCAST_CONF):
        for limit, is_broadcast in ((10, True), (9, False)):
            joined = spark.range(99).join(
                broadcast_if_small(spark.range(10), limit), "id"
            )
            assert ("Broadcast" in plan_of(joined)) == is_broadcast


def test_file_listing_above_threshold_is_not_broadcast(spark, tmp_path, plan_of):
    write_tree(tmp_path, {f"{n}.pdb": "" for n in range(2000)})
    listing = list_files(create_datasets_df(spark, ["a"]), str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        joined = (
            spark.range(10**6)
            .selectExpr("string(id) AS key")
            .join(listing, "key", "left")
        )
        assert "Broadcast" not in plan_of(joined)


@pytest.mark.parametrize(("n_folders", "is_spread"), [(3, False), (400, True)])
def test_listing_is_parallelized_only_for_large_trees(
    spark, tmp_path, n_folders, is_spread
):
    keys = ["top.pdb", *(f"all/{n}/deep/{n}.pdb" for n in range(n_folders))]
    write_tree(tmp_path, dict.fromkeys(keys, ""))
    listing = list_files(create_datasets_df(spark, ["a"]), str(tmp_path))
    assert sorted(row.key for row in listing.collect()) == sorted(keys)
    assert (len(listing.inputFiles()) > 1) == is_spread


def test_file_lookups_are_parallelized_for_large_flat_folder(spark, tmp_path):
    contents = {f"{n}.pdb": "x" * n for n in range(200)} | {"below/é %.pdb": "x"}
    write_tree(tmp_path, contents)
    datasets = create_datasets_df(spark, ["a"])
    serial_df, parallel_df = (
        list_files(datasets, str(tmp_path), lookups) for lookups in (1000, 20)
    )
    assert sorted(parallel_df.collect()) == sorted(serial_df.collect())
    assert parallel_df.count() == len(contents)
    assert len(parallel_df.inputFiles()) >= 10


def test_scans_prune_columns_and_push_down_filters_and_limits(
    spark, sample_tables, plan_of
):
    stats_plan = plan_of(
        proteins.dataset_plddt_stats(spark, sample_tables), "formatted"
    )
    assert (
        "struct<organism:string,query:string,dom_plddt:double,metadata:string>"
        in stats_plan
    )
    cpu_plan = plan_of(monitoring.cpu_usage(spark, sample_tables), "formatted")
    assert "EqualTo(metric,node_cpu_seconds_total)" in cpu_plan
    assert ", 8, Partial" in plan_of(
        validation.spot_sample_inputs(spark, sample_tables)
    )


def test_counter_rates_use_two_shuffles(spark, sample_tables, plan_of):
    assert (
        plan_of(monitoring.counter_rates(spark, sample_tables)).count("Exchange") == 2
    )


def test_rates_over_tumbling_windows(spark):
    points = [(0, 10.0), (15, 25.0), (30, 5.0), (45, 20.0), (300, 30.0), (3000, 40.0)]
    rows = [
        (at(seconds), "x_total", "node", "", value, at(0)) for seconds, value in points
    ]
    samples = spark.createDataFrame(rows, SCHEMAS["metric_samples"])
    rates = compute_windowed_rates(samples, RateWindows(step=timedelta(minutes=5)))
    assert collect_sorted_rows(
        rates.select(unix_seconds("window_end"), "n_samples", "rate")
    ) == [(at(300).timestamp(), 4, 35 / 45)]


def test_small_tile_and_strip_sizes_do_not_change_results(spark, awkward_tables):
    hits = filter_classified_hits(read_table(spark, awkward_tables, "search_hits"))
    for result, reference_sql in (
        (
            comparisons.compute_enrichment(hits, tile_side=2),
            families_sql.FAMILY_ENRICHMENT,
        ),
        (
            comparisons.compute_similarity(summarize_hits(hits), 1),
            families_sql.ORGANISM_SIMILARITY,
        ),
        (
            domains.count_family_cooccurrences(hits, families_per_strip=2),
            families_sql.FAMILY_COOCCURRENCE,
        ),
    ):
        assert_same_rows(result, run_sql(awkward_tables, reference_sql))


def test_abundance_without_broadcast(spark, awkward_tables):
    hits = filter_classified_hits(read_table(spark, awkward_tables, "search_hits"))
    with settings(spark, NO_BROADCAST_CONF):
        abundance = domains.estimate_family_abundance(hits, max_broadcast_families=0)
    assert_same_rows(
        abundance, run_sql(awkward_tables, families_sql.RESOLVE_AMBIGUOUS_FAMILIES)
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_label_components_matches_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(label_components(src, dst, 30))) == find_connected_components(
        range(30), edges
    )


@pytest.mark.parametrize("max_edges_in_one_task", [0, 10_000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, max_edges_in_one_task
):
    rng = Random(5)
    nodes = rng.sample(range(900), 900)
    chain = nodes[:300]
    star = nodes[300:600]
    rest = nodes[600:]
    edges = [*pairwise(chain), *((star[0], node) for node in star)]
    edges += [tuple(rng.choices(rest, k=2)) for _ in range(160)] * 2
    labels = connected_components(spark.createDataFrame(edges), max_edges_in_one_task)
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(collect_sorted_rows(labels)) == sorted(expected)


def compute_groups_brute_force(data_dir):
    strong_hits_sql = f"""SELECT organism, protein_id, target_id FROM {HITS}
                 WHERE target_id IS NOT NULL AND isfinite(max_tm) AND max_tm >= 0.7"""
    edges = [
        ((organism, 0, protein), (organism, 1, target))
        for organism, protein, target in zip(
            *run_sql(data_dir, strong_hits_sql).to_pydict().values()
        )
    ]
    root_by_node = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    root_by_protein = {
        node: root for node, root in root_by_node.items() if node[1] == 0
    }
    roots = list(root_by_protein.values())
    return sorted(
        (node[0], node[2], root[2], roots.count(root))
        for node, root in root_by_protein.items()
    )


def test_protein_groups_match_brute_force(spark, data_dir):
    assert sorted(
        collect_sorted_rows(proteins.protein_groups(spark, data_dir))
    ) == compute_groups_brute_force(data_dir)


def test_protein_groups_match_brute_force_when_fully_distributed(spark, awkward_tables):
    hits = read_table(spark, awkward_tables, "search_hits")
    groups = group_linked_proteins(hits, max_edges_in_one_task=0)
    assert sorted(collect_sorted_rows(groups)) == compute_groups_brute_force(
        awkward_tables
    )
