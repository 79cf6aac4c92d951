"""An exact self-join on shingle Jaccard similarity, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (VLDB 2021).

1. Deduplicate documents with identical shingle sets into one node, however many there are.
2. Count shingle frequencies across all sketches and prune nodes with too few shared shingles to
   match any other. Each remaining node uses its rarest shared shingles as probes (prefix filtering),
   enough that two similar nodes always share one. Common passages therefore rarely matter.
3. Partition similar nodes into groups of bounded size, and store each group with the union of its
   shingles.
4. Find candidate group pairs from the probe-by-group matrix. For each pair, compute every node's
   overlap with the other group's union, and run the exact comparison only where that upper bound
   is high enough.
5. Reduce the links to star graphs within each task, and then to connected components.

Document pairs are never materialised as rows. Counting every link in a cluster of n distinct near
duplicates takes (n / group size)^2 matrix products, distributed across executors. When only the
components are needed, the groups of a hot probe (one shared by many groups) are compared with a
single hub group. Only the nodes still outside the probe's largest component are then compared with
all other groups. This is equally exact, and linear for a tight cluster of near duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from carbonloom.llm.shingles import SHINGLES_SCHEMA, SKETCH_SCHEMA, JaccardSimilarity
from carbonloom.llm.tasks import annotate, map_batches
from carbonloom.llm.token_groups import (
    LINK_SCHEMA,
    TOKEN_GROUP_SCHEMA,
    build_groups,
    open_groups,
)
from carbonloom.operators.components import connected_components
from carbonloom.operators.frames import union_by_name
from carbonloom.operators.joins import broadcast_if_few, join_lookup
from carbonloom.sources.scratch import ScratchSpace, materialise

NEAR_DUPLICATE = JaccardSimilarity(width=5, min_percent=80)
MAX_GROUP_MEMBERS = 256
_MAX_GROUP_SHINGLES = 1 << 20
# Up to this many groups per probe, comparing all pairs is cheaper than rereading unmerged nodes' texts.
_GROUPS_IN_A_CROWD = 32


def _row_key() -> Column:
    """Return a join key that identifies a row even if its `doc_id` is null or shared by another text."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _with_node_ids(sketches: DataFrame) -> DataFrame:
    """Add `node`, the smallest `row` with the same shingle set, and `copies`, the count of such rows."""
    rows = sketches.drop("sketch")
    distinct_sets = (
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("row").alias("node"), count("*").alias("copies"))
    )
    defaults = {"node": coalesce("node", "row"), "copies": coalesce("copies", lit(1))}
    return (
        join_lookup(rows, distinct_sets, "fingerprint", "left")
        .withColumns(defaults)
        .drop("fingerprint")
    )


def _select_candidate_nodes(
    node_shingles: DataFrame, shared_shingles: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the nodes that may have links, each with its `probes` and its grouping key, `theme`.

    `theme` is the smallest shingle whose frequency is within a factor of two of the node's most
    frequent probe. Unlike a plain MinHash, it is robust to per-copy edits and to common phrases.
    """
    shingles_by_rarity = (
        node_shingles.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("shared"))
    )
    return (
        shingles_by_rarity.join(nodes, "node")
        .filter("size(shared) >= min_shared")
        .withColumn("n_probes", expr("size(shared) - min_shared + 1"))
        .selectExpr(
            "node",
            "key",
            "copies",
            "n_shingles",
            "slice(shared.shingle, 1, n_probes) AS probes",
            "array_min(filter(shared, s -> s.count / shared[n_probes - 1].count BETWEEN 0.5 AND 2)"
            ".shingle) AS theme",
        )
    )


def _build_probe_matrix(nodes: DataFrame) -> DataFrame:
    """Build the sparse probe-by-group matrix, with the minimum and maximum set size in each cell."""
    return (
        nodes.select(explode("probes").alias("probe"), "group", "n_shingles")
        .groupBy("probe", "group")
        .agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
    )


def _find_unmerged_nodes(
    nodes: DataFrame, components: DataFrame, hot_probes: DataFrame
) -> DataFrame:
    """Return the nodes that have a hot probe but are not yet in that probe's most common component."""
    node_probes = nodes.select("node", explode("probes").alias("probe"))
    node_probes = (
        join_lookup(node_probes, hot_probes, "probe", "left_semi")
        .join(components, "node", "left")
        .selectExpr("node", "probe", "coalesce(smallest, node) AS component")
    )
    main_components = node_probes.groupBy("probe", "component").count().groupBy("probe")
    main_components = main_components.agg(
        F.max(struct("count", "component"))["component"].alias("main")
    )
    unmerged = join_lookup(node_probes, main_components, "probe").filter(
        "component != main"
    )
    return nodes.join(unmerged, "node", "left_semi")


@dataclass(frozen=True)
class _NodeGroups:
    """Grouped nodes: their probe-by-group `matrix` and each group's materialised `contents`."""

    matrix: DataFrame
    contents: DataFrame


@dataclass(frozen=True)
class _SimilarityJoin:
    """A single run of the similarity join. Intermediate tables share the lifetime of `scratch`."""

    docs: DataFrame
    similarity: JaccardSimilarity
    group_members: int
    scratch: ScratchSpace

    def rows_and_nodes(self) -> tuple[DataFrame, DataFrame]:
        """Return every row with its `key` and `node`, and the candidate nodes that may have links."""
        texts = self.docs.select(_row_key(), "text")
        save_table = self.scratch.table
        sketches = annotate(
            texts, self.similarity.describe_sketches, SKETCH_SCHEMA, ["key"]
        )
        sketches = save_table(sketches.withColumn("row", monotonically_increasing_id()))
        rows = save_table(_with_node_ids(sketches))

        duplicate_rows = broadcast_if_few(rows.filter("row != node").select("row"))
        node_shingles = sketches.join(duplicate_rows, "row", "left_anti")
        node_shingles = node_shingles.selectExpr(
            "row AS node", "explode(sketch) AS shingle"
        )
        shared_shingles = save_table(
            node_shingles.groupBy("shingle").count().filter("count > 1")
        )
        nodes = save_table(
            _select_candidate_nodes(
                node_shingles, shared_shingles, rows.filter("row = node")
            )
        )
        self.scratch.release(sketches, shared_shingles)
        return rows, nodes

    def all_links(self, nodes: DataFrame) -> DataFrame:
        """Return `LINK_SCHEMA` rows that count every similar pair of nodes once."""
        groups = self._grouped(nodes)
        pairs = self._pairs(groups.matrix, groups.matrix, "a.group < b.group")
        return self._opened(pairs, groups, groups)

    def connected(self, nodes: DataFrame) -> DataFrame:
        """Map each linked `node` to the `smallest` in its component, skipping redundant comparisons."""
        groups = self._grouped(nodes)
        is_hot = (count("*") > _GROUPS_IN_A_CROWD).alias("is_crowded")
        probes = groups.matrix.groupBy("probe").agg(F.min("group").alias("hub"), is_hot)
        hot_probes = self.scratch.table(
            probes.filter("is_crowded").select("probe", "hub")
        )

        cells = join_lookup(groups.matrix, hot_probes, "probe", "left")
        cells = cells.filter("group = coalesce(hub, group)")
        links = self._opened(
            self._pairs(cells, groups.matrix, "a.group < b.group"), groups, groups
        )
        components = connected_components(links.select("node", "leader")).drop("size")
        if hot_probes.isEmpty():
            return components
        unmerged_nodes = self.scratch.table(
            _find_unmerged_nodes(nodes, components, hot_probes)
        )
        if unmerged_nodes.isEmpty():
            return components
        unmerged_groups = self._grouped(unmerged_nodes)
        links = self._opened(
            self._pairs(unmerged_groups.matrix, groups.matrix), unmerged_groups, groups
        )
        return connected_components(
            components.union(links.select("node", "leader"))
        ).drop("size")

    def _grouped(self, nodes: DataFrame) -> _NodeGroups:
        """Hash-partition each `theme` into as many groups as its node and shingle counts require."""
        load = greatest(
            count("*") / self.group_members, F.sum("n_shingles") / _MAX_GROUP_SHINGLES
        )
        group_counts = nodes.groupBy("theme").agg(ceil(load).alias("n_groups"))
        group_id = xxhash64("theme", pmod(xxhash64("node"), "n_groups"))
        nodes = self.scratch.table(
            join_lookup(nodes, group_counts, "theme").withColumn("group", group_id)
        )

        passthrough_columns = ["group", "node", "copies"]
        node_lookup = broadcast_if_few(nodes.select("key", *passthrough_columns))
        texts = self.docs.select(_row_key(), "text").join(node_lookup, "key")
        shingle_sets = annotate(
            texts,
            self.similarity.describe_shingles,
            SHINGLES_SCHEMA,
            passthrough_columns,
        )
        members = collect_set(struct("node", "copies", "shingles")).alias("members")
        contents = map_batches(
            shingle_sets.groupBy("group").agg(members), build_groups, TOKEN_GROUP_SCHEMA
        )
        return _NodeGroups(_build_probe_matrix(nodes), self.scratch.table(contents))

    def _pairs(
        self, left: DataFrame, right: DataFrame, order: str = "true"
    ) -> DataFrame:
        """Return the group pairs from two matrices that share a probe and pass the set size filter."""
        join_condition = expr(
            f"a.probe = b.probe AND {order} AND 100 * least(a.largest, b.largest)"
            f" >= {self.similarity.min_percent} * greatest(a.smallest, b.smallest)"
        )
        pairs = left.alias("a").join(right.alias("b"), join_condition)
        return pairs.selectExpr(
            "a.group AS left_group", "b.group AS right_group"
        ).distinct()

    def _opened(
        self, pairs: DataFrame, left: _NodeGroups, right: _NodeGroups
    ) -> DataFrame:
        """Return `LINK_SCHEMA` rows between paired groups, and within each group for a self-join."""
        for side, groups in (("left", left), ("right", right)):
            contents = groups.contents.toDF(f"{side}_group", side)
            pairs = join_lookup(pairs, contents, f"{side}_group")
        content_pairs = pairs.select("left", "right")
        if left is right:
            content_pairs = union_by_name(
                [content_pairs, left.contents.selectExpr("content AS left")]
            )
        compare_groups = partial(open_groups, min_percent=self.similarity.min_percent)
        links = map_batches(content_pairs, compare_groups, LINK_SCHEMA).groupBy(
            "node", "leader"
        )
        return self.scratch.table(links.agg(F.sum("n_links").alias("n_links")))


def find_similarity_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = NEAR_DUPLICATE,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `n_links`.

    `n_links` is the number of other rows similar to the document, and `component_id` is the smallest
    `doc_id` in its connected component, including its own. Null, empty and blank texts have no links.
    Every row is treated as a separate document, even with a duplicate or null `doc_id`; other columns
    are ignored. `group_members` affects only performance, never the result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, similarity, group_members, scratch)
        rows, nodes = join.rows_and_nodes()
        links = join.all_links(nodes)
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked_nodes = connected_components(links.select("node", "leader")).join(
            degrees, "node"
        )
        rows = materialise(
            join_lookup(rows, linked_nodes, "node", "left").selectExpr(
                "key.doc_id",
                "n_shingles",
                "copies - 1 + coalesce(n_links, 0) AS n_links",
                "coalesce(smallest, node) AS component",
            )
        )
    component_ids = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labelled_rows = join_lookup(rows, component_ids, "component")
    return labelled_rows.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = NEAR_DUPLICATE,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Keep one row per component of `find_similarity_components`, with all columns unchanged.

    The retained row has the smallest `doc_id`, with nulls last. Documents without words are all kept.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, similarity, group_members, scratch)
        rows, nodes = join.rows_and_nodes()
        rows = scratch.table(
            join_lookup(rows, join.connected(nodes), "node", "left")
            .filter("copies > 1 OR smallest IS NOT NULL")
            .groupBy(coalesce("smallest", "node").alias("component"), "key")
            .count()
        )
        canonical_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias(
            "first"
        )
        rows = join_lookup(
            rows, rows.groupBy("component").agg(canonical_key), "component"
        )
        duplicates = rows.filter("key != first OR count > 1").selectExpr(
            "key", "key = first AS stays"
        )
        duplicates = materialise(duplicates)

    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_few(duplicates.select("key")), "key", "left_anti"
    )
    repeated_canonical_keys = duplicates.filter("stays").select("key")
    if not repeated_canonical_keys.isEmpty():
        exact_duplicates = keyed_docs.join(
            broadcast_if_few(repeated_canonical_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
