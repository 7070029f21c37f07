"""Schemas and batch reader for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dataset_configs": (
        "organism string, input_bucket string, output_bucket string, n_partitions int"
    ),
    "prior_stats": "organism string, mean_plddt double, plddt_std double, note string",
    "domain_library": "target_id string, cath string, embedding array<float>",
    "source_archives": (
        "archive_id bigint, organism string, archive_name string, fetched_at timestamp, "
        "content binary"
    ),
    "structure_files": "path string, organism string, modified_at timestamp, content string",
    "bucket_objects": "path string, size_bytes bigint, modified_at timestamp",
    "search_hits": (
        "hit_id bigint, organism string, query string, chopping string, dom_plddt double, "
        "emb_rank int, target_id string, emb_score double, max_tm double, metadata string, "
        "written_at timestamp"
    ),
    "segment_rows": (
        "segment_id bigint, organism string, filename string, nres int, nres_dom int, ndom int, "
        "chopping string, runtime_s double, written_at timestamp"
    ),
    "tool_calls": (
        "call_id bigint, batch_id bigint, organism string, attempt int, instance string, "
        "started_at timestamp, ended_at timestamp, input_files array<string>, exit_code int, "
        "search_tsv string, segment_tsv string"
    ),
    "domain_vectors": (
        "domain_id bigint, organism string, query string, dom_plddt double, "
        "embedding array<float>"
    ),
    "metric_samples": (
        "ts timestamp, metric string, instance string, label_text string, value double, "
        "received_at timestamp"
    ),
    "metric_scrapes": "scrape_id bigint, instance string, scraped_at timestamp, body string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
