"""Near-duplicate document detection using MinHash LSH with tensored banding.

A document gets one half-band key from each of a few small collections of minhashes, and every pair
of half-band keys forms an LSH bucket key (Andoni and Indyk, "E2LSH", 2005). This lets 24
collections of 3 minhashes replace 276 bands of 6.

A widely quoted passage produces hot half-band keys among documents that are not near duplicates.
Documents with a hot key therefore first pass through an exact prefix filter on their rarest
shingles, so that the key is only shared by documents that could match.

Candidate pairs are never materialized. Similar documents are assigned to a group (``home``),
neighbouring groups form a cluster (``district``), and clusters are split into blocks of bounded
size. Blocks are paired if their clusters share a bucket key. The task for a block pair
(``meeting``) verifies its candidates on the full shingle sets and emits one link per document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.functions.rows import to_struct
from daybook.llm.batches import add_columns, as_binary, flat_bytes, sizes_to_offsets
from daybook.llm.frames import column, join_lookup, pack, clean_text_column, unpack
from daybook.llm.prefix_filter import partition_by_prefix
from daybook.llm.shingles import compute_half_band_keys, build_shingle_sets
from daybook.llm.unions import union_pairs
from daybook.operators.joins import salted_join
from daybook.operators.linking import with_component_id
from daybook.sources.workspace import Stage, freeze, staging

# Groups with more blocks than this get an extra probe pass. For smaller groups, comparing all block
# pairs is cheaper than probing. The result is the same either way.
_HOT_KEY_BLOCKS = 8

# When probing, each block also sends this many documents to its parent in a tree with this fan-out.
_PROBE_DOCS = 16
_PROBE_TREE_WIDTH = 8


class MinHashConfig(NamedTuple):
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. With the defaults, the false negative rate is 1 in 28,000
    for a pair at exactly 75%, and 1 in a million at 80%. A block holds about ``block_documents``
    documents or ``block_shingles`` shingles, whichever is reached first, which bounds task memory.
    A half-band key is hot if more than ``crowded_above`` documents share it. These last three
    settings do not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    collections: int = 24
    hashes_each: int = 3
    block_documents: int = 1024
    block_shingles: int = 1_000_000
    crowded_above: int = 64


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    matching: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Group whole documents into connected components of near duplicates.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id in its
    component) and ``kept`` (whether the row has that id).

    A text shorter than a shingle counts as one shingle. Null, empty and wordless texts have no
    shingles and match nothing. Rows with a null id also match nothing; they get a null component
    and are kept. Rows with the same id, including duplicates, share a component. A very long text
    needs about twenty times its size in task memory. Empty input gives empty output, and other
    columns are ignored.
    """
    texts = docs.select(column(id_column).alias("id"), column(text).alias("text"))
    # Ids may not be unique, so distribute work by a hash of id and text.
    texts = texts.withColumn("tag", xxhash64("id", "text"))
    with staging(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(texts, matching, with_sets=False))
        linkable = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
        # Link documents with identical shingle sets to one representative, and run LSH only on it.
        first_doc = F.min(struct("id", "tag", "n_shingles", "halves"))
        representatives = stage(
            linkable.groupBy("digest")
            .agg(first_doc.alias("first"), count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        duplicate_targets = stage(
            representatives.filter("copies > 1").select(
                "digest", col("id").alias("target")
            )
        )
        row_counts = stage(linkable.groupBy("id", "tag", "digest").count())
        doc_digests = row_counts.select(col("id").alias("node"), "digest")
        links = salted_join(
            doc_digests, duplicate_targets, ["digest"], "inner", left_id="node"
        ).drop("digest")
        texts = _deduplicate_texts(texts, row_counts.filter("count > 1").select("tag"))
        links = links.union(
            _find_near_duplicate_links(texts, representatives, matching, stage)
        )

        sizes = sketches.select("id", "tag", "n_shingles")
        return freeze(
            with_component_id(sizes, "id", links, "component_id", "tag").select(
                col("id").alias(id_column),
                "n_shingles",
                "component_id",
                col("id").eqNullSafe(col("component_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    matching: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return the row with the smallest id in each ``near_duplicates`` component, unchanged.

    If several rows have that id, only one is kept. All rows with a null id are kept.
    """
    components = near_duplicates(docs, id_column, text, matching).toDF(
        "id", "size", "group", "kept"
    )
    ids_to_deduplicate = freeze(
        components.dropna(subset="id")
        .groupBy("id", "kept")
        .count()
        .filter("not kept or count > 1")
    )
    packed = pack(docs, id=column(id_column))
    salt = col("row")[text]
    deduplicated = join_lookup(
        packed, ids_to_deduplicate.select("id"), ["id"], "anti", salt
    ).select("row")
    duplicate_ids = ids_to_deduplicate.filter("kept").select("id")
    if not duplicate_ids.isEmpty():
        duplicates = join_lookup(packed, duplicate_ids, ["id"], "semi", salt)
        first_row = min_by("row", xxhash64(col("row").cast("string")))
        deduplicated = deduplicated.union(
            duplicates.groupBy("id").agg(first_row).drop("id")
        )
    return unpack(deduplicated)


def _compute_sketches(
    texts: DataFrame, matching: MinHashConfig, with_sets: bool
) -> DataFrame:
    """Replace each text with its shingle count, half-band keys, and shingle set or set digest."""

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for batch in batches:
            shingles, offsets = build_shingle_sets(batch, matching.shingle_words)
            half_band_keys = compute_half_band_keys(
                shingles, offsets, matching.collections, matching.hashes_each
            )
            shingle_sets = as_binary(shingles, offsets)
            yield [
                np.diff(offsets),
                pa.FixedSizeListArray.from_arrays(
                    half_band_keys.ravel(), matching.collections
                ),
                (
                    shingle_sets
                    if with_sets
                    else [xxhash.xxh128_hexdigest(s) for s in shingle_sets.to_pylist()]
                ),
            ]

    content_field = "shingles binary" if with_sets else "digest string"
    schema = f"n_shingles long, halves array<long>, {content_field}"
    return add_columns(texts, clean_text_column("text"), schema, sketch_batches).drop(
        "text"
    )


def _deduplicate_texts(texts: DataFrame, duplicate_tags: DataFrame) -> DataFrame:
    """Deduplicate by id and text, applying ``distinct`` only to rows known to have duplicates."""
    if duplicate_tags.isEmpty():
        return texts
    duplicates = join_lookup(texts, duplicate_tags, ["tag"], "semi", None)
    return join_lookup(texts, duplicate_tags, ["tag"], "anti", None).unionByName(
        duplicates.distinct()
    )


def _find_near_duplicate_links(
    texts: DataFrame, representatives: DataFrame, matching: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return links that connect every verified pair of distinct shingle sets."""
    candidates = _find_candidates(representatives, matching, stage)
    hot_key_docs = candidates.filter(size("crowded") > 0)
    if not hot_key_docs.isEmpty():
        cells = partition_by_prefix(
            _block_hot_key_docs(texts, hot_key_docs, matching, stage),
            matching.percent,
            stage,
        )
        candidates = _find_candidates(
            stage(_scope_hot_keys_to_cells(candidates, cells)), matching, stage
        )

    grouped_docs = _with_group_weights(candidates.drop("n_shingles", "crowded"), stage)
    large_group_docs = grouped_docs.filter(col("weight") > _HOT_KEY_BLOCKS)
    if large_group_docs.isEmpty():
        return _verify(texts, stage(_assign_block_pairs(grouped_docs, stage)), matching)

    # Probing a large group block by block connects most of it in linear time. The connected
    # documents then move to their own group, whose blocks need no comparison with each other.
    probe_links = stage(
        _verify(texts, stage(_assign_probe_blocks(large_group_docs)), matching)
    )
    grouped_docs = _with_group_weights(
        stage(_reassign_linked_groups(grouped_docs, probe_links, stage)), stage
    )
    return probe_links.union(
        _verify(texts, stage(_assign_block_pairs(grouped_docs, stage)), matching)
    )


def _find_candidates(
    sketches: DataFrame, matching: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return documents with at least two shared half-band keys, with their group and ``load``.

    A half-band key unique to one document cannot form a shared bucket key, so these are dropped
    first, which eliminates most documents. A shared key's anchor is the smallest id that has it. A
    document's group (``home``) comes from its second-smallest anchor, since a single key may be
    shared by chance or through a common passage. Groups only affect packing, by helping co-locate
    near duplicates in one block. ``crowded`` lists the document's hot keys.
    """
    half_band_keys = sketches.select(
        "id", "tag", "n_shingles", explode("halves").alias("half")
    )
    key_stats = half_band_keys.groupBy("half").agg(
        F.min("id").alias("anchor"), count("*").alias("size")
    )
    shared_keys = stage(key_stats.filter("size > 1"))
    block_fraction = col("n_shingles") / matching.block_shingles
    load = least(greatest(block_fraction, lit(1 / matching.block_documents)), lit(1.0))
    hot_keys = F.filter("shared", lambda key: key["size"] > matching.crowded_above)[
        "half"
    ]
    return stage(
        salted_join(half_band_keys, shared_keys, ["half"], "inner", left_id="tag")
        .groupBy("id", "tag", "n_shingles")
        .agg(sort_array(collect_set(struct("anchor", "half", "size"))).alias("shared"))
        .filter(size("shared") > 1)
        .select(
            "id",
            "tag",
            "n_shingles",
            sort_array("shared.half").alias("halves"),
            hot_keys.alias("crowded"),
            xxhash64(col("shared.anchor")[1]).alias("home"),
            load.alias("load"),
            lit(False).alias("is_united"),
        )
    )


def _block_hot_key_docs(
    texts: DataFrame, hot_key_docs: DataFrame, matching: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return the shingle sets of documents with hot keys, blocked by their first hot key."""
    grouped_docs = _with_group_weights(
        hot_key_docs.select("tag", "load", col("crowded")[0].alias("home")), stage
    )
    block = xxhash64("home", _block_number(ceil("weight"))).alias("block")
    blocked_texts = join_lookup(
        texts.dropna(subset="id"),
        grouped_docs.select("tag", block),
        ["tag"],
        "inner",
        None,
    )
    return stage(
        _compute_sketches(blocked_texts, matching, with_sets=True).select(
            "block", "tag", "shingles"
        )
    )


def _scope_hot_keys_to_cells(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Rehash each hot key with its prefix filter cell. This is safe because links never cross cells."""
    cell = coalesce("cell", "tag")
    scoped_keys = transform("crowded", lambda key: xxhash64(key, cell))
    half_band_keys = concat(array_except("halves", "crowded"), scoped_keys).alias(
        "halves"
    )
    return candidates.join(cells, "tag", "left").select(
        "id", "tag", "n_shingles", half_band_keys
    )


def _with_group_weights(grouped_docs: DataFrame, stage: Stage) -> DataFrame:
    """Add a ``weight`` column with the size of each document's group, measured in blocks."""
    weights = stage(grouped_docs.groupBy("home").agg(F.sum("load").alias("weight")))
    return stage(salted_join(grouped_docs, weights, ["home"], "inner", left_id="tag"))


def _block_number(n_blocks: Column) -> Column:
    return pmod("tag", n_blocks)


def _block_pair_columns(host: Column, guest: Column) -> list[Column]:
    """Return a document's tag, block pair id (``meeting``) and own block id (``side``)."""
    pair_id = xxhash64(least(host, guest), greatest(host, guest))
    return [col("tag"), pair_id.alias("meeting"), guest.alias("side")]


def _assign_probe_blocks(docs: DataFrame) -> DataFrame:
    """Pair each block of a large group with itself, adding probe documents to connect the blocks."""
    docs = docs.withColumn("number", _block_number(ceil("weight")))
    row_number = F.row_number().over(
        Window.partitionBy("home", "number").orderBy("tag")
    )
    docs = docs.withColumn("is_scout", row_number <= _PROBE_DOCS)
    parent = when(col("is_scout"), floor(col("number") / _PROBE_TREE_WIDTH))
    block_numbers = array_distinct(array_compact(array("number", parent)))
    block = xxhash64("home", "number")
    return docs.withColumn("number", explode(block_numbers)).select(
        *_block_pair_columns(block, block)
    )


def _reassign_linked_groups(
    grouped_docs: DataFrame, links: DataFrame, stage: Stage
) -> DataFrame:
    """Move each connected component that fills at least one block into its own group."""
    components = with_component_id(
        grouped_docs.drop("is_united", "weight"), "id", links, "root", "tag"
    )
    large_components = (
        components.groupBy("root")
        .agg((F.sum("load") >= 1).alias("is_united"))
        .filter("is_united")
    )
    in_large_component = col("is_united").isNotNull()
    group_id = when(in_large_component, xxhash64("root", "is_united")).otherwise(
        col("home")
    )
    joined = salted_join(components, stage(large_components), ["root"], left_id="tag")
    return joined.withColumns({"home": group_id, "is_united": in_large_component}).drop(
        "root"
    )


def _build_lsh_buckets(grouped_docs: DataFrame, stage: Stage) -> DataFrame:
    """Return the groups in each bucket that has a candidate pair, with its ``heaviest`` group.

    Buckets are pre-aggregated by group before the shuffle, so each has one row per group
    regardless of how many documents it holds.
    """
    buckets = stage(
        grouped_docs.select("*", posexplode("halves").alias("position", "second"))
        .withColumn("first", explode(F.slice("halves", 1, col("position"))))
        .groupBy(
            xxhash64("first", "second").alias("key"), "home", "weight", "is_united"
        )
        .agg((~col("is_united") & (count("*") > 1)).alias("has_pair"))
    )
    largest_group = F.max(to_struct(weight="weight", home="home")).alias("heaviest")
    candidate_keys = stage(
        buckets.groupBy("key").agg(largest_group, _has_pair()).filter("has_pair")
    )
    return stage(
        salted_join(
            buckets, candidate_keys.drop("has_pair"), ["key"], "inner", left_id="home"
        )
    )


def _has_pair() -> Column:
    """Return an aggregate that checks for a candidate pair within or across a bucket's groups."""
    return ((count("*") > 1) | F.max("has_pair")).alias("has_pair")


def _cluster_groups(buckets: DataFrame, stage: Stage) -> DataFrame:
    """Cluster groups by their largest neighbour and count the ``blocks`` in each cluster.

    Without clustering, a large group would be replicated to each of its many small neighbours.
    """
    largest_neighbour = F.max("heaviest")["home"]
    cluster_id = when(col("is_united"), col("home")).otherwise(
        xxhash64(largest_neighbour)
    )
    groups = stage(
        buckets.groupBy("home", "weight", "is_united").agg(cluster_id.alias("district"))
    )
    cluster_sizes = groups.groupBy("district").agg(
        ceil(F.sum("weight")).alias("blocks")
    )
    joined = salted_join(groups, cluster_sizes, ["district"], "inner", left_id="home")
    return stage(joined.select("home", "district", "blocks"))


def _assign_block_pairs(grouped_docs: DataFrame, stage: Stage) -> DataFrame:
    """Replicate each document to the blocks of every cluster that shares a bucket key with its own."""
    buckets = _build_lsh_buckets(grouped_docs, stage)
    clusters = _cluster_groups(buckets, stage)
    # A bucket's groups fall into only a few clusters, so pair clusters instead of groups.
    bucket_clusters = stage(
        salted_join(buckets, clusters, ["home"], "inner", left_id="key")
        .groupBy("key", "district", "blocks")
        .agg(_has_pair())
    )
    target_clusters = bucket_clusters.drop("has_pair").toDF(
        "key", "host_district", "host_blocks"
    )
    cluster_pairs = stage(
        salted_join(
            bucket_clusters,
            target_clusters,
            ["key"],
            "inner",
            left_id="district",
            right_id="host_district",
        )
        .filter("has_pair or host_district != district")
        .select("district", "host_district", "host_blocks")
        .distinct()
    )
    group_assignments = grouped_docs.select("tag", "home")
    clustered_docs = salted_join(
        group_assignments, clusters, ["home"], "inner", left_id="tag"
    )
    source_block = xxhash64("district", _block_number(col("blocks")))
    return (
        salted_join(clustered_docs, cluster_pairs, ["district"], "inner", left_id="tag")
        .withColumn("host_number", explode(sequence(lit(0), col("host_blocks") - 1)))
        .select(
            *_block_pair_columns(xxhash64("host_district", "host_number"), source_block)
        )
    )


def _verify(texts: DataFrame, visits: DataFrame, matching: MinHashConfig) -> DataFrame:
    """Recompute the candidates' shingle sets and link near duplicates within each block pair."""
    candidate_texts = join_lookup(
        texts.dropna(subset="id"), visits.select("tag"), ["tag"], "semi", None
    )
    shingle_sets = _compute_sketches(candidate_texts, matching, with_sets=True)
    id_type = dict(texts.dtypes)["id"]

    def verify_block_pair(meeting: pa.Table) -> pa.Table:
        return _link_meeting(meeting, matching.percent)

    return (
        join_lookup(shingle_sets, visits, ["tag"], "inner", None)
        .groupBy("meeting")
        .applyInArrow(verify_block_pair, f"node {id_type}, target {id_type}")
    )


def _link_meeting(meeting: pa.Table, percent: int) -> pa.Table:
    """Verify candidate pairs within one block or between two, skipping those already connected."""
    data, byte_offsets = flat_bytes(meeting["shingles"].combine_chunks())
    _, codes, counts = np.unique(
        data.view(np.uint64), return_inverse=True, return_counts=True
    )
    # Only shingles that occur more than once in this block pair can be in an intersection.
    is_shared = counts[codes] > 1
    offsets = sizes_to_offsets(is_shared)[byte_offsets // 8]
    shingle_sets = np.split(codes[is_shared], offsets[1:-1])
    n_shared = np.diff(offsets)

    sizes = meeting["n_shingles"].to_numpy()
    side = meeting["side"].to_numpy()
    if np.all(side == side[0]):
        side = np.arange(len(meeting))
    half_band_keys = (
        pc.list_flatten(meeting["halves"]).to_numpy().reshape(len(meeting), -1)
    )

    def is_similar(overlap: np.ndarray, doc: int, candidates: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (sizes[doc] + sizes[candidates] - overlap)

    roots = np.arange(len(meeting))
    in_set = np.zeros(len(counts), bool)
    eligible_docs = np.flatnonzero((n_shared > 0) & (100 * n_shared >= percent * sizes))
    for start, doc in enumerate(eligible_docs[:-1], 1):
        candidates = eligible_docs[start:]
        candidates = candidates[
            (roots[candidates] != roots[doc]) & (side[candidates] != side[doc])
        ]
        candidates = candidates[
            is_similar(np.minimum(n_shared[doc], n_shared[candidates]), doc, candidates)
        ]
        candidates = candidates[
            (half_band_keys[candidates] == half_band_keys[doc]).sum(axis=1) >= 2
        ]
        if len(candidates):
            in_set[shingle_sets[doc]] = True
            hits = in_set[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            in_set[shingle_sets[doc]] = False
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[is_similar(overlap, doc, candidates)]
            union_pairs(roots, np.full(len(matches), doc), matches)
    links = pa.table({"node": meeting["id"], "target": meeting["id"].take(roots)})
    return links.filter(roots != np.arange(len(meeting)))
