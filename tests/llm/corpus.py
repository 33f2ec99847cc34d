"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "group",
    "size",
    "draw",
    "offset",
    "text_hash",
    "key",
    "name",
    "a.b",
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in every column, blank and very long texts, duplicate IDs and rows."""
    rng = random.Random(1)
    duplicate_row = (7, random_text(rng, 40), "books")
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n ", None),
        (None, random_text(rng, 30), "web"),
        (None, None, None),
        (4, random_text(rng, 30_000), "books"),
        (5, "x" * 20_000, "web"),
        (6, "Größe   naïve 東京 \U0001f600 <|endoftext|> it's\r\n\r\n end ", "web"),
        duplicate_row,
        duplicate_row,
        (7, random_text(rng, 3), "web"),
        (-(2**63), random_text(rng, 12), "books"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    conflicting_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *conflicting_cols, F.create_map(F.lit(1), F.lit(2)).alias("extras")
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


def assert_edge_case_rows_preserved(rows: list) -> None:
    """Assert that the result contains every edge-case document unchanged."""
    actual = [(row.doc_id, row.text, row.source) for row in rows]
    assert sorted(actual, key=repr) == sorted(make_edge_case_rows(), key=repr)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_or_cartesian_nodes(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not any(
        node in plan for node in ("Python", "InArrow", "InPandas", "Cartesian")
    )


def connected_components(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
