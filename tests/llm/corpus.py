"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
row document line content place first repeats fingerprint component node size target taken copies
weight draw row_key words lines parts carried kept n_words found shard start length ids payload
record original sha1 count score labels truth toxic a.b
""".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with occasional stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice("the of and to in is that for".split())
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c\n", "web"),
    (None, generate_text(9004, 30), "web"),
    (None, None, None),
    (9005, generate_text(9005, 40), "books"),
    (9005, generate_text(9005, 40), "books"),
    (9005, generate_text(9006, 25), "Books"),
    (-9007, "İK Straße naïve 漢字 😀\x00  end\r\n", "é"),
    (2**62, generate_text(9008, 30_000), "books"),
    (9009, "x" * 50_000, ""),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows and add the conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, "doc_id long, text string, source string")
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_connected_groups(n_nodes: int, edges) -> list[set[int]]:
    """Return each node's connected component, indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids) -> int | None:
    return min((id_ for id_ in ids if id_ is not None), default=None)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plans(plans: list[str]) -> None:
    assert plans
    for plan in plans:
        assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
