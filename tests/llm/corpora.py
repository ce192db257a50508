"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "bits cell component_id copies count digest doc draw events fingerprint group host id is_guest "
    "key label length n_links number offset part piece rank rate row salt score shard size vector"
).split()

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ra tu ne so vi"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, *syllables: str) -> str:
    return " ".join(words(rng, n_words, *syllables))


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows that cover edge cases.

    Includes null, empty, whitespace-only, non-alphabetic, non-ASCII and very long texts, as well
    as a duplicate row and a null id.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "12 34 ... !?"),
        (9005, "İstanbul ǅ 語 \U0001f600 a b \x00 é"),
        (9006, generate_text(random.Random(9), 150_000)),
        (9007, "kalo mira tune"),
        (9007, "kalo mira tune"),
        (None, "so vi so vi ne"),
    ]


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def compute_component_ids(nodes, edges) -> dict:
    """Map each node to the lowest id in its connected component, using label propagation."""
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
