"""Input and output locations for a job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from foldcensus.filesystem import DATASET_PLACEHOLDER, qualify_uri
from foldcensus.runtime import new_temp_folder
from foldcensus.sinks.table import Table


@dataclass(frozen=True)
class Folders:
    """A job's storage locations. The first three use ``{organism}`` as a dataset placeholder.

    Attributes:
        inputs: structure files.
        outputs: per-protein files.
        domains: per-domain structure files.
        summaries: family summaries and the statistics file.
        reports: missing-id reports.
        metrics: metric text files.
        tables: internal tables and streaming checkpoints, used to resume after a restart.
    """

    inputs: str
    outputs: str
    domains: str
    summaries: str
    reports: str
    metrics: str
    tables: str

    @classmethod
    def under(cls, root: str, **overrides: str | None) -> "Folders":
        """Build the default layout under ``root``, applying any per-folder ``overrides``."""
        defaults = {
            "inputs": f"{root}/inputs/{DATASET_PLACEHOLDER}",
            "outputs": f"{root}/outputs/{DATASET_PLACEHOLDER}",
            "domains": f"{root}/domains/{DATASET_PLACEHOLDER}",
            **{
                name: f"{root}/{name}"
                for name in ("summaries", "reports", "metrics", "tables")
            },
        }
        paths = defaults | {name: path for name, path in overrides.items() if path}
        return cls(**{name: qualify_uri(path) for name, path in paths.items()})

    @classmethod
    def of_run(cls, spark: SparkSession, root: str | None) -> "Folders":
        """Build the layout under ``root``, defaulting to a new temp folder on shared storage."""
        return cls.under(root or new_temp_folder(spark, "run"))

    def table(
        self, spark: SparkSession, name: str, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return the job's internal table with the given name."""
        return Table(spark, f"{self.tables}/{name}", partition_by)
