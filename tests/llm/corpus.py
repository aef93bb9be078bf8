"""Small synthetic test corpora and brute-force reference implementations."""

import random
import string
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractmark.sources.scratch import stage

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "item",
    "node",
    "group",
    "size",
    "kept",
    "label",
    "vector",
    "position",
    "a.b",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Materialize the rows as a table, adding columns whose names collide with internal ones."""
    names = [column.split()[0] for column in schema.split(", ")]
    arrow_table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(names)}
    )
    df = spark.createDataFrame(arrow_table, schema).coalesce(3)
    return stage(
        df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, n_lines: int) -> str:
    return "\n".join(
        " ".join(words(rng, rng.randint(8, 30))).capitalize() + "."
        for _ in range(n_lines)
    )


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for index, word in zip(
        rng.sample(range(len(edited)), n_edits), words(rng, n_edits)
    ):
        edited[index] = word
    return edited


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def shingle_set(tokens: Sequence, width: int) -> set[tuple]:
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def jaccard_cluster_ids(sets: list[set], threshold_pct: int) -> list[int]:
    def is_similar(a: int, b: int) -> bool:
        overlap = len(sets[a] & sets[b])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    return brute_force_components(len(sets), is_similar)


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest index in its connected component, checking all pairs."""
    component_ids = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if component_ids[a] != component_ids[b] and has_edge(a, b):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids
