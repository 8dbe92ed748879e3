"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "row",
    "result",
    "outcome",
    "spans",
    "slot",
    "anchors",
    "rows",
    "first",
    "a.b",
]

_SYLLABLES = [
    "an",
    "ble",
    "ch",
    "é",
    "er",
    "ion",
    "ku",
    "lo",
    "ñ",
    "ou",
    "re",
    "st",
    "th",
    "wi",
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def generate_edge_case_documents(
    rng: random.Random, long_words: int = 30_000
) -> list[tuple]:
    """Generate null, blank, short, non-ASCII and very long texts, duplicate rows, and duplicate or null IDs."""
    duplicate_text = generate_text(rng, 70)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-2, "One"),
        (-1, "Two WORDS\x00here \U0001f600 日本語 é\x1c\x85 ▁"),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9002, generate_text(rng, 60)),
        (9002, generate_text(rng, 61)),
        (None, duplicate_text),
        (None, generate_text(rng, 62)),
        (1 << 40, generate_text(rng, long_words)),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def deduplicate_and_sort_documents(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct documents sorted by ID (nulls last), then by text."""
    return sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )


def find_connected_components(nodes: list, has_edge) -> dict:
    """Map each node to the first node of its connected component, using brute-force pairwise comparison."""
    roots = {}
    for start in nodes:
        frontier = [] if start in roots else [start]
        roots.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return roots
