"""Build a Merkle tree over the rows of a dataset, with an inclusion proof for each row.

All digests are SHA-256. An internal node hashes the concatenated lower-case hex digests of its
children. The manifest is a table of nodes with parent pointers, which is traversed with a
recursive CTE.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    nvl2,
    octet_length,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from daybook.llm.frames import column, join_lookup
from daybook.operators.joins import salted_join
from daybook.operators.ordering import number_rows
from daybook.operators.skew import get_shuffle_partitions
from daybook.operators.totals import union_tables
from daybook.sources.workspace import Stage, staging, store

_DIGEST_BYTES = 32

# Node ids are encoded as (index of first leaf) * _LEVELS + level.
_LEVELS = 128

# Number of consecutive leaves that share a lane (a join salt). Nodes are replicated to the lanes
# of all their leaves, so the few nodes near the root do not skew the join onto a few tasks.
_LANE_LEAVES = 128
_LANES_PER_PARTITION = 16

_NODE_COLUMNS = ["node", "digest", "n_leaves", "is_subroot", "group", "id"]

# For each proof step, insert the running digest among its siblings and hash the result.
_FOLD = f"""aggregate(steps, folded, (below, step) -> unhex(sha2(lower(hex(
    overlay(step.siblings, below, {_DIGEST_BYTES} * step.slot + 1, 0))), 256)))"""

# LIMIT ALL lifts Spark's default limit of one million rows on recursive CTEs.
PATH_TO_ROOT_SQL = f"""
WITH RECURSIVE climb (id, leaf, lane, target, subroot, proof, folded) AS (
    SELECT id, leaf, lane, target, subroot, steps, {_FOLD} FROM {{starts}}
    UNION ALL
    SELECT id, leaf, climb.lane, flight.target, coalesce(climb.subroot, flight.subroot),
        concat(proof, steps), {_FOLD}
    FROM climb JOIN {{flights}} flight ON flight.node = climb.target AND flight.lane = climb.lane
)
SELECT * FROM climb WHERE target IS NULL LIMIT ALL
"""


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if it is null."""
    texts = [column(name).cast("string") for name in fields]
    encoded = [coalesce(concat(octet_length(t), lit(":"), t), lit("-")) for t in texts]
    return unhex(sha2(concat(*encoded), 256))


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    id_column: str = "doc_id",
    group: str = "source",
    arity: int = 3,
) -> DataFrame:
    """Return the nodes of a Merkle tree over the ``leaf_digest`` of each row's full ``fields``.

    Each ``group`` gets a subtree with its leaves ordered by id. Every ``arity`` consecutive nodes
    share a parent, as do any left over at the end, until one node remains. These subtree roots
    (subroots) are then combined in the same way, ordered by group. Only digests are shuffled.

    Each node has a ``node`` id, ``parent`` (null for the root), ``level``, ``digest``,
    ``n_leaves``, ``is_subroot``, ``group`` and, for leaves, the row's ``id``. ``siblings`` holds
    the concatenated digests of its siblings, and ``slot`` is its index among them.

    The null group sorts first, and null ids sort last. Ties on id are broken by digest, and each
    duplicate row gets its own leaf. Null and empty fields hash differently. A task holds two copies
    of a very long text in memory. Empty input produces no nodes, and other columns are ignored.
    """
    if arity < 2:
        raise ValueError("A node must be able to have at least two children")
    hashed = df.select(
        column(group),
        column(id_column),
        leaf_digest(fields),
        monotonically_increasing_id(),
    ).toDF("group", "id", "digest", "serial")
    with staging(df.sparkSession) as stage:
        numbered = number_rows(
            stage(hashed), [col("group").isNotNull(), *hashed.columns]
        )
        group_aggs = [F.min("line_no").alias("first"), count("*").alias("width")]
        groups = stage(numbered.groupBy("group").agg(*group_aggs))
        n_groups, max_width = groups.agg(count("*"), F.max("width")).first()
        leaves = join_lookup(
            numbered, groups, ["group"], "inner", "line_no"
        ).withColumns(
            {
                "node": (col("line_no") - 1) * _LEVELS,
                "n_leaves": lit(1).cast("long"),
                "is_subroot": lit(False),
                "position": col("line_no") - col("first"),
            }
        )
        lower_levels = _levels(1, max_width or 0, arity)
        lower_nodes, subroots = _build_levels(
            leaves, lower_levels, arity, ["group"], stage
        )

        subroots = number_rows(subroots, ["node"]).withColumns(
            {
                "is_subroot": lit(True),
                "position": col("line_no") - 1,
                "width": lit(n_groups),
            }
        )
        upper_nodes, root = _build_levels(
            subroots, _levels(lower_levels.stop, n_groups, arity), arity, [], stage
        )
        link_types = {"parent": "long", "slot": "int", "siblings": "binary"}
        root = root.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in link_types.items()}
        )
        level = (col("node") % _LEVELS).cast("int")
        return store(
            union_tables([root, *upper_nodes, *lower_nodes]).withColumn("level", level)
        )


def verify_rows(
    df: DataFrame, manifest: DataFrame, fields: Sequence[str], id_column: str = "doc_id"
) -> DataFrame:
    """Verify each row's current contents against a previously built manifest.

    Returns the id; the manifest's ``leaf``, ``subroot`` and ``root`` in hex; the ``proof``, which
    lists the ``slot`` and ``siblings`` at each level from the leaf up; ``folded_root``, the root
    recomputed from the row and its proof; and ``verified``, whether the two roots match.

    If several leaves share an id, a row matches the first with the same digest, falling back to
    the first with that id. Null ids match each other. A row with no matching leaf fails
    verification and only has the root populated. Duplicate rows are checked individually, and
    unmatched leaves are not reported. Empty input gives empty output, and other columns are ignored.
    """
    spark = df.sparkSession
    root = manifest.filter(isnull("parent")).first() or Row(
        node=0, level=0, digest=None
    )
    n_lanes = _LANES_PER_PARTITION * get_shuffle_partitions(spark)
    row_digests = df.select(
        column(id_column), leaf_digest(fields), monotonically_increasing_id()
    )
    with staging(spark) as stage:
        links = _parent_links(manifest, root.node)
        initial_proofs = _init_proofs(
            stage(row_digests.toDF("id", "folded", "serial")), links, stage
        )
        initial_proofs = store(
            initial_proofs.withColumn("lane", _lane_of(lit(0)) % n_lanes)
        )
        skip_links = store(
            _replicate_to_lanes(_build_skip_links(links, root.level, stage), n_lanes)
        )

    def hex_encode_siblings(step: Column) -> Column:
        digests = regexp_extract_all(_hex(step["siblings"]), lit(".{64}"), 0)
        return step.withField("siblings", digests)

    root_digest = lit(root.digest).cast("binary")
    has_leaf = col("leaf").isNotNull()
    return spark.sql(
        PATH_TO_ROOT_SQL, starts=initial_proofs, flights=skip_links
    ).select(
        col("id").alias(id_column),
        _hex("leaf").alias("leaf"),
        _hex(when(has_leaf, coalesce("subroot", root_digest))).alias("subroot"),
        _hex(root_digest).alias("root"),
        transform("proof", hex_encode_siblings).alias("proof"),
        _hex("folded").alias("folded_root"),
        (has_leaf & (col("folded") == root_digest)).alias("verified"),
    )


def _hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))


def _levels(start_level: int, width: int, arity: int) -> range:
    """Return the levels needed to reduce ``width`` nodes to one, beginning at ``start_level``."""
    return range(
        start_level, start_level + next(n for n in range(_LEVELS) if arity**n >= width)
    )


def _build_levels(
    nodes: DataFrame, levels: range, arity: int, tree_keys: Sequence[str], stage: Stage
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees bottom-up, returning the non-root nodes and the root of each tree.

    Input nodes must have their ``position`` in the tree and the ``width`` of its lowest level.
    """
    linked_nodes, roots = [], []
    for level in levels:
        roots.append(nodes.filter("width = 1"))
        parent_columns = {
            "position": expr(f"position div {arity}"),
            "width": expr(f"(width + {arity - 1}) div {arity}"),
        }
        sibling_groups = stage(
            nodes.filter("width > 1")
            .withColumns(parent_columns)
            .groupBy(*tree_keys, *parent_columns)
            .agg(
                sort_array(collect_list(struct(*_NODE_COLUMNS))).alias("children"),
                (F.min("node") - F.min("node") % _LEVELS + level).alias("parent"),
                F.sum("n_leaves").alias("n_leaves"),
            )
        ).withColumn(
            "run", aggregate("children.digest", lit(b""), lambda acc, x: concat(acc, x))
        )
        siblings = overlay(
            "run", lit(b""), col("slot") * _DIGEST_BYTES + 1, _DIGEST_BYTES
        )
        children = sibling_groups.select(
            "parent", "run", posexplode("children").alias("slot", "child")
        )
        linked_nodes.append(
            children.select("child.*", "parent", "slot", siblings.alias("siblings"))
        )

        parents = sibling_groups.select(
            *tree_keys,
            *parent_columns,
            "n_leaves",
            col("parent").alias("node"),
            unhex(sha2(_hex("run"), 256)).alias("digest"),
            lit(False).alias("is_subroot"),
        )
        nodes = union_tables([parents, children.select("child.*").limit(0)])
    return linked_nodes, union_tables(
        root.select(*_NODE_COLUMNS) for root in [*roots, nodes]
    )


def _parent_links(manifest: DataFrame, root_id: int) -> DataFrame:
    """Return each node's proof ``steps`` to its parent, with a ``target`` that is null at the root."""
    step = when(col("parent").isNotNull(), struct("slot", "siblings"))
    return manifest.select(
        *["node", "level", "n_leaves", "id", "digest"],
        array_compact(array(step)).alias("steps"),
        nullif("parent", lit(root_id)).alias("target"),
        when(col("is_subroot"), col("digest")).alias("subroot"),
    )


def _init_proofs(row_digests: DataFrame, links: DataFrame, stage: Stage) -> DataFrame:
    """Join each row's current digest (``folded``) to its ``leaf`` and that leaf's parent link."""
    leaf_link = struct(
        "node", col("digest").alias("leaf"), "steps", "target", "subroot"
    )
    leaves = links.filter("level = 0")
    first_by_id = stage(
        leaves.groupBy("id").agg(
            F.min(leaf_link).alias("first"), count("*").alias("size")
        )
    )
    duplicate_id_leaves = join_lookup(
        leaves, first_by_id.filter("size > 1").select("id"), ["id"], "semi", "node"
    )
    first_by_digest = duplicate_id_leaves.groupBy(
        "id", col("digest").alias("folded")
    ).agg(F.min(leaf_link).alias("same"))

    matched = salted_join(
        row_digests, first_by_id, ["id"], left_id="serial", nulls_match=True
    )
    matched = join_lookup(
        matched, stage(first_by_digest), ["id", "folded"], "left", "serial"
    )
    return matched.withColumn("own", coalesce("same", "first")).select(
        "id", "folded", "own.*"
    )


def _build_skip_links(links: DataFrame, root_level: int, stage: Stage) -> DataFrame:
    """Extend each internal node's link through its ancestors, up to level 3, 7, 15, 31 or the root.

    Spark shuffles every row and its partial proof on each iteration of a recursive CTE. Doubling
    the skip length keeps the shuffle volume within a small multiple of the final proof size at any
    tree depth. Links are built top-down, so no join key has more rows than a node has children.
    """
    links = links.drop("id", "digest")
    skip_links, ancestor_links = [links.limit(0)], []
    for level in range(root_level - 1, 0, -1):
        level_links = links.filter(col("level") == level)
        if ancestor_links:
            remaining_path = struct("steps", "target", "subroot").alias("rest")
            ancestor_paths = union_tables(ancestor_links).select(
                col("node").alias("target"), remaining_path
            )
            extended = {
                "steps": concat("steps", coalesce("rest.steps", array())),
                "target": nvl2("rest", "rest.target", "target"),
                "subroot": coalesce("subroot", "rest.subroot"),
            }
            level_links = stage(
                level_links.join(ancestor_paths, "target", "left")
                .withColumns(extended)
                .drop("rest")
            )
        skip_links.append(level_links)
        is_skip_boundary = level & (level + 1) == 0
        ancestor_links = [] if is_skip_boundary else [*ancestor_links, level_links]
    return union_tables(skip_links)


def _lane_of(leaf_offset: Column) -> Column:
    leaf_index = expr(f"node div {_LEVELS}") + leaf_offset
    return call_function("div", leaf_index, lit(_LANE_LEAVES))


def _replicate_to_lanes(flights: DataFrame, n_lanes: int) -> DataFrame:
    """Replicate each skip link to every ``lane`` (join salt) used by its descendant leaves."""
    first_lane = _lane_of(lit(0))
    lanes = sequence(
        first_lane, least(_lane_of(col("n_leaves") - 1), first_lane + n_lanes - 1)
    )
    return flights.withColumn("lane", explode(lanes)).withColumn(
        "lane", col("lane") % n_lanes
    )
