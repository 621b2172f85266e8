"""Near-duplicate detection using MinHash LSH, exact verification and connected components.

No step materializes all pairs in a bucket:

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Every node is compared with the pivot (smallest node) of each of its buckets, which connects most groups at once.
3. Buckets that still span multiple components are resolved exactly. A node with too many shingles unique to it
   among the remaining nodes cannot match, and is pruned; this clears buckets caused by boilerplate. Nodes outside
   a bucket's largest component are then compared with all the others.

Comparisons run in tiles of bounded size, which return a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from titlemill.llm.components import connected_components, merge_components
from titlemill.llm.rows import annotate, document_key, join_findings, unique_column_name
from titlemill.llm.shingles import SKETCH_TYPES, MinHash
from titlemill.operators.joins import broadcast_if_small, lookup, repartition_for_fanout
from titlemill.operators.ranking import keep_first
from titlemill.sources.scratch import BlobTable, SizedDataFrame, ScratchTable

# Approximate number of shingles on each side of a tile, counting every set as at least _MIN_SHINGLES.
# Larger tiles replicate each set less often, while smaller ones spread a bucket more evenly across tasks.
TILE_SHINGLES = 2**18
_MIN_SHINGLES = 2**9


class NearDuplicates:
    """Group ``docs`` into connected components of near duplicates.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size becomes a single
    shingle. Rows with no words or a null id never match, and are kept. Different texts with the same id are treated
    as different documents.
    """

    def __init__(
        self,
        docs: DataFrame,
        minhash: MinHash = MinHash(),
        tile_shingles: int = TILE_SHINGLES,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._docs = docs
        self._minhash = minhash
        self._tile_shingles = tile_shingles
        self._id_column = id_column
        self._key = document_key(id_column, text_column)
        self._texts = docs.select(
            self._key.alias("doc"), F.col(text_column).alias("text")
        )
        self._sketches = ScratchTable(
            self._sketch(self._texts, ["n_shingles", "digest", "bands"]), "sketches"
        )

        eligible = self._sketches.rows.filter(
            (F.col("n_shingles") > 0) & F.col("doc.id").isNotNull()
        )
        first_doc = F.min(struct("doc", "n_shingles", "bands")).alias("first")
        distinct = eligible.groupBy("digest").agg(first_doc, count("*").alias("copies"))
        numbered = distinct.select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        )
        nodes = ScratchTable(numbered, "nodes")

        labelled = _with_component_label(nodes.rows, self._connect(nodes.rows))
        groups = labelled.groupBy("label").agg(
            F.min("doc").alias("first"), F.sum("copies").alias("size")
        )
        canonical = ScratchTable(
            groups.filter("size > 1").select("label", "first"), "groups"
        )
        self._firsts = ScratchTable(
            lookup(labelled, canonical, ["label"], "node").select("digest", "first"),
            "firsts",
        )
        nodes.drop()

    def components(self) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` (its group's minimum id) and ``kept`` (ids match)."""
        return self._with_first().select(
            F.col("doc.id").alias(self._id_column),
            "n_shingles",
            coalesce("first.id", "doc.id").alias("component_id"),
            coalesce(F.col("first.id") == F.col("doc.id"), lit(True)).alias("kept"),
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping a single copy of the row with the smallest id in each group."""
        grouped = self._with_first().filter(F.col("first").isNotNull())
        counts = grouped.groupBy(
            "doc", (F.col("doc") == F.col("first")).alias("is_first")
        ).count()
        duplicates = ScratchTable(
            counts.filter("NOT is_first OR count > 1"),
            "surplus",
            repeated=count_if("is_first"),
        )
        flag_column = unique_column_name(self._docs, "is_first")
        flagged = annotate(
            self._docs,
            self._key,
            duplicates,
            lambda match: {flag_column: match["is_first"]},
        )
        unique_docs = flagged.filter(F.col(flag_column).isNull())
        if duplicates.measures["repeated"]:
            dedup_window = Window.partitionBy(self._key).orderBy(
                xxhash64(to_json(struct("*")))
            )
            ranked = flagged.filter(flag_column).withColumn(
                flag_column, row_number().over(dedup_window)
            )
            return unique_docs.drop(flag_column).union(
                ranked.filter(F.col(flag_column) == 1).drop(flag_column)
            )
        return unique_docs.drop(flag_column)

    def _with_first(self) -> DataFrame:
        return lookup(
            self._sketches.rows, self._firsts, ["digest"], "doc", "left"
        ).withColumn("first", when(F.col("doc.id").isNotNull(), F.col("first")))

    def _sketch(self, texts: DataFrame, columns: Sequence[str]) -> DataFrame:
        minhash = self._minhash
        template = texts.drop("text").select(
            "*", *[lit(None).cast(SKETCH_TYPES[col]).alias(col) for col in columns]
        )
        return texts.mapInArrow(
            lambda batches: minhash.sketch(batches, columns), template.schema
        )

    def _connect(self, nodes: DataFrame) -> SizedDataFrame:
        """Return the component root (``leader``) of every ``node`` that is connected to a smaller node."""
        members = _find_bucket_members(nodes)
        candidates = ScratchTable(
            nodes.join(members.rows, "node", "left_semi").select("doc", "node"),
            "candidates",
        )
        texts = join_findings(self._texts, F.col("doc"), candidates, "found").select(
            "text", "found.node"
        )
        sketches = BlobTable(
            self._sketch(texts, ["bands", "signature", "shingles"]), "sets"
        )
        if sketches.count > candidates.count:
            sketches = BlobTable(
                keep_first(sketches.rows, ["node"], ["signature"]), "sets"
            )

        non_pivots = members.rows.filter(F.col("node") != F.col("pivot"))
        roots = connected_components(
            self._compare(_group_candidates_by_pivot(members.rows), sketches.rows)
        )
        pending = _unresolved_bucket_members(
            _with_component_label(
                non_pivots.select("bucket", "node", "n_shingles"), roots
            )
        )
        if pending.count:
            pending = _unresolved_bucket_members(
                pending.rows.join(
                    self._hopeless(pending.rows, sketches.rows), "node", "left_anti"
                )
            )
        if pending.count:
            new_edges = self._compare(_bucket_probe_groups(pending.rows), sketches.rows)
            roots = merge_components(roots, new_edges)
        members.drop()
        sketches.drop()
        return roots

    def _hopeless(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the nodes that share too few shingles with all other ``members`` combined to match any of them."""
        member_sketches = repartition_for_fanout(
            sketches.join(members, "node", "left_semi"), "node"
        )
        shingles = member_sketches.select(
            "node",
            F.size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            F.min("size").alias("size"),
        )
        unshared = (
            shingle_stats.filter(F.col("node") == F.col("last"))
            .groupBy("node", "size")
            .count()
        )
        size = F.col("size").cast("long")
        ratio = self._minhash.ratio
        prunable = unshared.filter(
            (size - F.col("count")) * ratio.denominator < size * ratio.numerator
        ).select("node")
        return broadcast_if_small(ScratchTable(prunable, "hopeless"))

    def _compare(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Compare each ``group``'s probes with its other members, and return edges between the labels of similar nodes.

        Both sides are hash-partitioned into splits, and each tile pairs one split from each side.
        """
        is_probe = F.col("probe")
        weight = greatest("n_shingles", lit(_MIN_SHINGLES))

        def num_splits(side: Column) -> Column:
            return least(
                ceil(F.sum(when(side, weight)) / self._tile_shingles), count_if(side)
            )

        grids = members.groupBy("group").agg(
            num_splits(is_probe).alias("rows"), num_splits(~is_probe).alias("columns")
        )
        with_grid = lookup(
            members,
            ScratchTable(grids.filter("rows * columns > 1"), "grids"),
            ["group"],
            "node",
            "left",
        )
        side_splits = coalesce(
            when(is_probe, F.col("rows")).otherwise(F.col("columns")), lit(1)
        )
        split_index = pmod(xxhash64("node"), side_splits)
        fanout = coalesce(
            when(is_probe, F.col("columns")).otherwise(F.col("rows")), lit(1)
        )
        replicated = with_grid.join(sketches, "node").withColumn(
            "facing", explode(sequence(lit(0), fanout - 1))
        )
        tiled = replicated.withColumns(
            {
                "row": when(is_probe, split_index).otherwise(F.col("facing")),
                "column": when(is_probe, F.col("facing")).otherwise(split_index),
            }
        ).select(
            "group",
            "row",
            "column",
            "probe",
            "node",
            "label",
            "bucket",
            "bands",
            "signature",
            "shingles",
        )
        tiles = repartition_for_fanout(tiled, "group", "row", "column").groupBy(
            "group", "row", "column"
        )
        minhash = self._minhash
        return tiles.applyInArrow(
            lambda tile: minhash.link_tile(tile), "node long, leader long"
        )


def _find_bucket_members(nodes: DataFrame) -> ScratchTable:
    """Return the members of every ``bucket`` with multiple nodes, with the smallest node as ``pivot``.

    Buckets with identical members are deduplicated, keeping the smallest bucket id.
    """
    repartitioned = repartition_for_fanout(
        nodes.select("node", "n_shingles", "bands"), "node"
    )
    banded = repartitioned.withColumn("bucket", explode("bands")).drop("bands")
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        count("*").alias("count"),
        bit_xor(xxhash64("node")).alias("membership"),
    )
    distinct = (
        buckets.filter("count > 1")
        .groupBy("pivot", "count", "membership")
        .agg(F.min("bucket").alias("bucket"))
    )
    shared = ScratchTable(distinct.drop("membership"), "buckets")
    members = lookup(
        banded,
        shared.select("bucket", "pivot"),
        ["bucket"],
        "node",
        key_counts=shared.rows,
    )
    return ScratchTable(members, "members")


def _with_component_label(df: DataFrame, roots: SizedDataFrame) -> DataFrame:
    """Add the ``label`` of each ``node``'s component."""
    joined = df.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("label", coalesce("leader", "node")).drop("leader")


def _group_candidates_by_pivot(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, with the pivot as the probe against the other nodes in its buckets."""
    node, pivot = F.col("node"), F.col("pivot")
    candidates = members.select("pivot", "node", "n_shingles").distinct()
    null_bucket = lit(None).cast("long")
    return candidates.withColumns(
        {"group": pivot, "probe": node == pivot, "label": node, "bucket": null_bucket}
    )


def _unresolved_bucket_members(members: DataFrame) -> ScratchTable:
    """Return the members of buckets with multiple labels, adding the bucket's most frequent label as ``main``."""
    by_label = members.groupBy("bucket", "label").count()
    buckets = by_label.groupBy("bucket").agg(
        max_by("label", "count").alias("main"), count("*").alias("labels")
    )
    unresolved_buckets = ScratchTable(
        buckets.filter("labels > 1").drop("labels"), "open-buckets"
    )
    return ScratchTable(
        lookup(members.drop("main"), unresolved_buckets, ["bucket"], "node"),
        "open-seats",
    )


def _bucket_probe_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group per bucket: all its nodes, plus a probe for each node outside the main component."""
    probe_flags = when(F.col("label") == F.col("main"), lit([False])).otherwise(
        lit([False, True])
    )
    return members.withColumns(
        {"group": F.col("bucket"), "probe": explode(probe_flags)}
    )
