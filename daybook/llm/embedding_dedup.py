"""Near-duplicate detection for embeddings, using one HNSW graph per shard."""

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from daybook.llm.frames import column, fingerprint, is_finite, join_lookup
from daybook.llm.hnsw import DEGREE, build_graph, range_search
from daybook.llm.unions import union_pairs
from daybook.operators.joins import salted_join
from daybook.operators.linking import with_component_id
from daybook.operators.skew import get_shuffle_partitions
from daybook.sources.workspace import freeze, staging

log = logging.getLogger(__name__)


class SearchConfig(NamedTuple):
    """Settings for building and searching the HNSW graphs.

    A shard holds about ``shard_rows`` distinct vectors or ``shard_bytes`` of vector data, whichever
    is less, and each task holds two shards. Every shard search is first audited against brute
    force, using ``audit_queries`` sampled queries and as many synthetic probes just inside the
    threshold. The beam width starts at ``first_beam`` and doubles until the audit reaches
    ``target_recall``, which is guaranteed once the beam covers the whole shard.
    """

    shard_rows: int = 20_000
    first_beam: int = 32
    audit_queries: int = 200
    target_recall: float = 0.999
    shard_bytes: int = 16 << 20


class RecallAuditStats(NamedTuple):
    """Summary of the recall audits across all shard ``searches``.

    A search is ``exhaustive`` if its beam covers the whole shard, as is common for tiny shards.
    """

    searches: int
    exhaustive: int
    widest_beam: int | None
    lowest_recall: float | None


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    search: SearchConfig = SearchConfig(),
    report: Callable[[RecallAuditStats], None] = log.info,
) -> DataFrame:
    """Find connected components of vectors linked by cosine similarity of at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (number of other rows linked directly),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that is its own id).
    Every link is verified in double precision. Links are counted within each search task, so the
    full edge list is never materialised. Exact duplicates are searched once. ``report`` is called
    with the beam width and recall statistics.

    Only vectors of equal length are compared, and if ``label`` is given, only those with equal
    labels. A row has no links if its id or label is null, or its vector is null, empty, zero or
    has a null or non-finite element. A row with a null id gets a null component and is kept.
    Duplicate rows link to each other, and rows that share an id share a component. Empty input
    gives empty output, and other columns are ignored.
    """
    if not -1 < threshold < 1:
        raise ValueError("The threshold must lie between -1 and 1")
    values = column(vector).cast("array<double>")
    blocking_key = column(label) if label else lit(0)
    is_valid = is_finite(values) & exists(values, lambda x: x != 0)
    is_valid &= column(id_column).isNotNull() & blocking_key.isNotNull()
    keyed = df.select(
        column(id_column).alias("id"),
        when(is_valid, fingerprint(blocking_key, values)).alias("key"),
        fingerprint(blocking_key, size(values)).alias("block"),
        values.alias("vector"),
    )
    with staging(df.sparkSession) as stage:
        distinct_vectors = stage(
            keyed.dropna(subset="key")
            .groupBy("block", "key")
            .agg(F.min("id"), count("*"), first("vector"))
            .toDF("block", "key", "id", "copies", "vector")
        )
        matches = stage(
            _search_shards(_build_shards(distinct_vectors, search), threshold, search)
        )
        audit_stats = matches.dropna(subset="beam").agg(
            count("*"), count_if("is_exhaustive"), F.max("beam"), F.min("recall")
        )
        report(RecallAuditStats(*audit_stats.first()))
        matches = matches.filter("n_links > 0").select("key", "id", "n_links", "root")
        exact_counts = distinct_vectors.select(
            "key", "id", (col("copies") - 1).alias("n_links")
        )
        link_counts = stage(
            exact_counts.union(matches.drop("root"))
            .groupBy("key", col("id").alias("original"))
            .agg(F.sum("n_links").alias("n_links"))
        )
        nodes = stage(
            salted_join(keyed.select("id", "key"), link_counts, ["key"], left_id="id")
        )
        edges = matches.select("id", "root").union(
            nodes.select("id", "original").dropna()
        )
        components = with_component_id(
            nodes, "id", edges.toDF("node", "target"), "component_id", "key"
        )
        return freeze(
            components.select(
                col("id").alias(id_column),
                coalesce("n_links", lit(0)).alias("n_links"),
                "component_id",
                col("id").eqNullSafe(col("component_id")).alias("kept"),
            )
        )


def _build_shards(distinct_vectors: DataFrame, search: SearchConfig) -> DataFrame:
    """Build one row per shard, holding its members, their unit vectors and its graph layers."""
    shards_by_bytes = 8 * F.sum(size("vector")) / search.shard_bytes
    num_shards = ceil(greatest(count("*") / search.shard_rows, shards_by_bytes))
    shard_counts = distinct_vectors.groupBy("block").agg(num_shards.alias("shards"))
    member = struct("key", "id", "copies")
    sharded = join_lookup(
        distinct_vectors, freeze(shard_counts), ["block"], "inner", "key"
    ).withColumns({"shard": pmod(xxhash64("key"), col("shards")), "member": member})
    schema = (
        "block string, shard long, shards long, vectors binary, layers array<binary>, "
        f"members array<{dict(sharded.dtypes)['member']}>"
    )
    by_shard = sharded.repartition(
        get_shuffle_partitions(sharded.sparkSession), "block", "shard"
    )
    return by_shard.groupBy("block", "shard").applyInArrow(_build_shard, schema)


def _build_shard(table: pa.Table) -> pa.Table:
    # Keys are hashes, so sorting by key gives the random order that graph construction needs.
    table = table.sort_by("key")
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    vectors = _l2_normalise(vectors / np.abs(vectors).max(axis=1, keepdims=True))
    return pa.table(
        {
            **{name: table[name][:1] for name in ("block", "shard", "shards")},
            "vectors": [vectors.tobytes()],
            "layers": [[layer.tobytes() for layer in build_graph(vectors)]],
            "members": pa.ListArray.from_arrays(
                [0, len(table)], table["member"].combine_chunks()
            ),
        }
    )


def _search_shards(
    shards: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Search every pair of shards within a block, including each shard against itself.

    Links are symmetric, so only the higher-numbered shard (``guest``) queries the graph of the
    lower-numbered one (``host``). The querying shard's graph is dropped before the shuffle.
    """
    shard_pairs = shards.withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    shard_pairs = shard_pairs.withColumns(
        {
            "host": least("shard", "other"),
            "guest": greatest("shard", "other"),
            "layers": when(col("shard") <= col("other"), col("layers")),
        }
    )
    id_type = (
        shards.schema["members"].dataType.elementType["id"].dataType.simpleString()
    )

    def search_pair(shard_pair: pa.Table) -> pa.Table:
        return _search_shard(shard_pair, threshold, search)

    audit_schema = "beam long, recall double, is_exhaustive boolean"
    return (
        shard_pairs.repartition(
            get_shuffle_partitions(shards.sparkSession), "block", "host", "guest"
        )
        .groupBy("block", "host", "guest")
        .applyInArrow(
            search_pair,
            f"key string, id {id_type}, n_links long, root {id_type}, {audit_schema}",
        )
    )


def _search_shard(
    shard_pair: pa.Table, threshold: float, search: SearchConfig
) -> pa.Table:
    """Search one shard pair and return each linked member's link count and union-find root.

    An extra row holds the recall audit result.
    """
    shard_pair = shard_pair.sort_by("shard")
    members = pa.Table.from_struct_array(pc.list_flatten(shard_pair["members"]))
    vectors = [
        np.frombuffer(data.as_py()).reshape(len(shard_members), -1)
        for data, shard_members in zip(shard_pair["vectors"], shard_pair["members"])
    ]
    index_vectors = vectors[0]
    query_vectors = vectors[-1]
    layers = [
        np.frombuffer(layer, np.int32).reshape(-1, 2 * DEGREE)
        for layer in shard_pair["layers"][0].as_py()
    ]
    beam, recall = tune_beam_width(
        index_vectors, layers, query_vectors, threshold, search
    )

    query_nodes = (
        np.arange(len(index_vectors), dtype=np.int32)
        if index_vectors is query_vectors
        else None
    )
    copies = members["copies"].to_numpy()
    query_offset = len(members) - len(query_vectors)
    n_links = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for src, dst in range_search(
        index_vectors, layers, query_vectors, threshold, beam, query_nodes
    ):
        is_canonical_pair = src + query_offset > dst
        src = src[is_canonical_pair] + query_offset
        dst = dst[is_canonical_pair]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        union_pairs(roots, src, dst)
    columns = [members["key"], members["id"], n_links, members["id"].take(roots)]
    linked = pa.table(columns, ["key", "id", "n_links", "root"]).filter(n_links > 0)
    audit = pa.table(
        {
            "beam": [beam],
            "recall": [recall],
            "is_exhaustive": [beam >= len(index_vectors)],
        }
    )
    return pa.concat_tables([linked, audit], promote_options="default")


def tune_beam_width(
    index_vectors: np.ndarray,
    layers: list[np.ndarray],
    query_vectors: np.ndarray,
    threshold: float,
    search: SearchConfig,
) -> tuple[int, float]:
    """Return the first beam width to reach the target recall against brute force, and its recall.

    Recall is averaged over queries, so queries with many easy matches cannot mask misses on those
    with few. Synthetic probes keep the audit meaningful when the sampled queries have no matches.
    """
    rng = np.random.default_rng(0)
    sampled, centres = (
        vectors[rng.permutation(len(vectors))[: search.audit_queries]]
        for vectors in (query_vectors, index_vectors)
    )
    noise = rng.standard_normal(centres.shape)
    orthogonal = _l2_normalise(
        noise - centres * (noise * centres).sum(axis=1, keepdims=True)
    )
    angle = 0.99 * np.arccos(threshold)
    queries = np.vstack([sampled, centres * np.cos(angle) + orthogonal * np.sin(angle)])
    expected = (queries @ index_vectors.T >= threshold).sum(axis=1)
    queries = queries[expected > 0]
    expected = expected[expected > 0]

    beam = search.first_beam
    while True:
        hits = np.zeros(len(queries))
        for query_indices, _ in range_search(
            index_vectors, layers, queries, threshold, beam
        ):
            np.add.at(hits, query_indices, 1)
        recall = float(np.mean(hits / expected)) if len(queries) else 1.0
        if recall >= search.target_recall or beam >= len(index_vectors):
            return beam, recall
        beam *= 2


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
