"""Names and formats shared with the search tool, the published files and the metric feed."""

# The search tool names domains {protein id}{separator}{number}.
DOMAIN_SEPARATOR = "_merizo_"

# Column that identifies the protein in each of the tool's two outputs.
NAME_COLUMNS = {"search": "query", "segment": "filename"}

# Columns of each tool output that are persisted to tables.
TOOL_COLUMNS = {
    "search": "query chopping dom_plddt emb_rank target_id emb_score max_tm metadata".split(),
    "segment": "filename nres nres_dom ndom chopping runtime_s".split(),
}

# Family reported for a hit on an unlabelled library entry.
UNLABELLED_FAMILY = "None"

# Object naming: each protein has one input and up to three outputs, one per kind.
BUCKET_SCHEME = "s3a://"
INPUT_SUFFIX = ".pdb"
OUTPUT_SUFFIXES = {
    "segment": "_segment.tsv",
    "search": "_search.tsv",
    "parsed": ".parsed",
}

# Defaults for settings omitted from a dataset's configuration.
DEFAULT_PARTITIONS = 300
SUMMARY_BUCKET = "cath-summary"

# File names and headers of the published reports.
REPORT_HEADER = "cath_id,count"
SUMMARY_SUFFIX = "_cath_summary.csv"
SUMMARY_HEADER = "cath_code,count"
STATISTICS_FILE = "plDDT_means.csv"
STATISTICS_HEADER = ("organism", "mean plddt", "plddt std")

# Metrics used by the monitoring panels. Gauge pairs are (free, capacity).
FAILURE_METRIC = "merizo_search_failed"
CPU_METRIC = "node_cpu_seconds_total"
NETWORK_METRICS = (
    "node_network_receive_bytes_total",
    "node_network_transmit_bytes_total",
)
MEMORY_GAUGES = ("node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes")
DISK_GAUGES = ("node_filesystem_avail_bytes", "node_filesystem_size_bytes")
MEMORY_ALERT_THRESHOLD = 80.0

# Key columns for proteins, domains and metric series.
PROTEIN_KEY = ("organism", "protein_id")
DOMAIN_KEY = ("organism", "query")
SERIES_KEY = ("metric", "instance", "label_text")
