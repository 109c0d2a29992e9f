"""Small test corpora and assertion helpers. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import to_multiset

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "It's 12,345.67 now,  isn't it?\n\nI'LL go; e.g. a.b:c!\r\n",
    "Cafe\u0301 \u00a0 naïve\u2003 \u0301\u3000 word \x85 end \x1c \x00 . ",
    "ΟΔΟΣ İstanbul STRAßE ﬁn \u212b \u1100\u1161\u11a8",
    "你好世界。\n\U0001f469\u200d\U0001f4bb\U0001f600 ٣٤ Ⅷ ½",
    "a <|endoftext|> b<|startoftext|><|endoftext|>.\n<|ENDOFTEXT|> <|endoftext",
    "a" * 1001 + " " + "ab" * 700 + " " + "!" * 333 + "\n" * 70,
]

# Names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "key",
    "count",
    "score",
    "size",
    "spans",
    "kept",
    "a.b",
    "_left_salt",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding, label) tuples."""
    schema = pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "label": "int32"}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_preserves_conflicting_columns(
    df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each conflicting column appears once and only ``overwritten_columns`` changed."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten_columns
    )


def with_group_size_limit(func: Callable, max_rows: int) -> Callable:
    """Wrap a per-group function so that it fails if a group exceeds ``max_rows`` rows."""

    def wrapper(group: pa.Table, *args):
        if len(group) > max_rows:
            raise AssertionError(f"One group holds {len(group)} rows")
        return func(group, *args)

    return wrapper


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text from random pseudo-words mixed with a few frequent stop words."""
    syllables = [
        "ba",
        "ko",
        "mi",
        "ren",
        "tu",
        "sha",
        "ve",
        "dor",
        "an",
        "el",
        "pi",
        "gu",
    ]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def write_corpus(
    data_dir: Path, docs: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    """Write documents and labels as Parquet tables and return the directory path.

    ``docs`` holds (doc_id, text, source) tuples; ``labels`` holds (doc_id, quality, toxic) tuples.
    """
    doc_rows = [
        (i, text, "en", source, text and len(text) or 0) for i, text, source in docs
    ]
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, doc_rows),
        ("labels", labels_schema, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_brute_force(
    df: DataFrame, data_dir: str, reference_sql: str
) -> None:
    """Assert that column names, types and rows match the result of ``reference_sql`` in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = pa.table(connection.sql(reference_sql))
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(zip(*actual.to_pydict().values())) == to_multiset(
        zip(*expected.to_pydict().values())
    )
