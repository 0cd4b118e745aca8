"""Small test corpora and helpers. All texts and vectors are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterline.llm.linking import compare_tiles
from tests.builders import create_df

# Column names that the operators use themselves.
CLASHING_NAMES = (
    "row document node root key kept line lines size label score predicted fingerprint group block leaves length "
    "rank slot shard pieces copies scope _salt _key"
).split()

# Covers null and empty texts, a duplicate row, an ID with two different texts, and null IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "This row comes twice"),
    (9004, "This row comes twice"),
    (9005, "One text of this id"),
    (9005, "Quite another under that same number"),
    (None, "Nobody has named me"),
    (None, None),
    (-9006, "Émoji 😀 no break ▁ \x00 <s> <|endoftext|> 漢字"),
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text in which a few words are frequent and most are rare."""
    syllables = "ka lo mi ne su ta ri vo de pu an el".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in (*CLASHING_NAMES, "odd.name") if name not in df.columns
    ]
    return df.select("*", *[lit("extra").alias(name) for name in extra_columns])


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and extra columns that collide with operator columns."""
    return with_clashing_columns(
        create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def track_tile_row_counts(monkeypatch, operator_module: ModuleType) -> list[int]:
    """Spy on an operator's ``compare_tiles`` and return a list recording how many rows each call sends to tiles."""
    row_counts = []

    def compare_tiles_spy(df, *args):
        row_counts.append(df.agg(F.sum("blocks")).first()[0] or 0)
        return compare_tiles(df, *args)

    monkeypatch.setattr(operator_module, "compare_tiles", compare_tiles_spy)
    return row_counts


def find_connected_components(
    vertices: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {vertex: min(members) for vertex, members in components.items()}


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component, or None. Edges are pairs of row indices."""
    roots = find_connected_components(range(len(ids)), edges)
    root_id_pairs = [
        (roots[i], row_id) for i, row_id in enumerate(ids) if row_id is not None
    ]
    return [
        min(
            (row_id for root, row_id in root_id_pairs if root == roots[i]), default=None
        )
        for i in range(len(ids))
    ]
