"""Near-duplicate document detection using MinHash LSH banding.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Documents whose signatures agree in a band share a bucket. Each bucket's most connected member is its leader.
   Buckets with the same leader form a *candidate group*, so a pair is compared once instead of once per band.
3. Each group is split into small blocks, whose members are compared with each other and with the leader. This
   resolves most groups, including very large groups of close copies, in linear time.
4. Members of a large group that are not connected to the leader are then compared with all other members, one
   block pair per task. No candidate is lost, no task holds a whole group, and only spanning edges are emitted.
   If many are unmatched, as with templated pages, each is first compared with its rare-shingle group (`family`),
   the few documents it shares the most rare shingles with. Shingles exclusive to that group prune other pairs.
5. Connected components are computed over the edges from all candidate groups.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    as_bytes,
    split_batches_by_size,
    get_lengths,
    concat_ranges,
)
from tillflow.llm.components import connected_components
from tillflow.llm.frames import (
    filter_by_ids,
    salted_join,
    deduplicate_by_id,
    select_texts,
)
from tillflow.llm.minhash import MinHash
from tillflow.sources.scratch import Steps, materialize

# A document's weight is 1, plus 1 per this many shingles. Sizing blocks by weight also bounds their byte size.
_SHINGLES_PER_WEIGHT = 1_000
_SMALL_BLOCK = 128
_LARGE_BLOCK = 512

# Above this many blocks of unmatched members, counting a group's shingles is cheaper than replicating its texts.
_FEW_BLOCKS = 8

# Maximum document frequency of a rare shingle. More frequent shingles are simply not used to prune pairs.
_MAX_FAMILY = 32


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept` per document.

    Text is split on ASCII whitespace and A-Z is lowercased. A text that is null or has no words has no shingles
    and matches nothing. Rows with a null id are dropped, and rows with the same id are deduplicated by keeping
    the greatest text.
    """
    docs = deduplicate_by_id(select_texts(docs))
    with Steps(docs.sparkSession) as steps:
        sketches = steps.keep(_compute_sketches(docs, minhash))
        doc_nodes = _group_identical_sets(sketches.drop("signature"), steps)
        distinct_sketches = filter_by_ids(
            sketches.filter("n_shingles > 0"),
            doc_nodes.filter("doc_id != node"),
            "left_anti",
        )
        candidates = _build_candidate_groups(distinct_sketches, docs, minhash, steps)
        components = connected_components(
            _link_candidate_groups(candidates, minhash, steps), steps
        )
        node_components = steps.keep(
            components.join(doc_nodes.groupBy("node").count(), "node")
        )
        doc_components = salted_join(
            doc_nodes, node_components, "node", "count", "doc_id", how="left"
        )
        groups = doc_components.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        )
        return materialize(
            groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns."""
    duplicates = near_duplicates(docs, minhash).filter(~F.col("kept"))
    return filter_by_ids(deduplicate_by_id(docs), duplicates, "left_anti")


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = minhash.shingle_sets(as_bytes(batch["text"]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": get_lengths(shingle_sets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in minhash.signatures(shingle_sets)
                    ],
                }
            )

    return docs.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _group_identical_sets(sketches: DataFrame, steps: Steps) -> DataFrame:
    """Map each document to its representative `node`, the minimum id with the same shingle set."""
    non_empty = sketches.filter("n_shingles > 0")
    groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    duplicate_groups = steps.keep(groups.filter("copies > 1"))
    doc_nodes = salted_join(
        sketches, duplicate_groups, "digest", "copies", "doc_id", how="left"
    )
    return steps.keep(
        doc_nodes.select(
            "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")
        )
    )


def _build_candidate_groups(
    sketches: DataFrame, docs: DataFrame, minhash: MinHash, steps: Steps
) -> DataFrame:
    """Return one row per candidate document, with the `leaders` of its groups and its size, signature and text."""
    band_bytes = 2 * minhash.band_rows
    num_bands = minhash.permutations // minhash.band_rows
    bucket_keys = ", ".join(
        f"xxhash64({band}, substr(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(num_bands)
    )
    doc_buckets = sketches.selectExpr(
        "doc_id", f"explode(array({bucket_keys})) AS bucket"
    )
    bucket_sizes = steps.keep(
        doc_buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = salted_join(doc_buckets, bucket_sizes, "bucket", "size", "doc_id")
    collisions = steps.keep(
        collisions.withColumn("reach", F.sum("size").over(Window.partitionBy("doc_id")))
    )

    leader_id = F.max(F.struct("reach", "doc_id"))["doc_id"]
    leaders = steps.keep(
        collisions.groupBy("bucket", "size").agg(leader_id.alias("leader"))
    )
    doc_leaders = salted_join(
        collisions.select("bucket", "doc_id"), leaders, "bucket", "size", "doc_id"
    )
    candidates = memberships = steps.keep(
        doc_leaders.groupBy("doc_id").agg(F.collect_set("leader").alias("leaders"))
    )
    weight = 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)
    for details in (
        sketches.select("doc_id", "n_shingles", weight.alias("weight"), "signature"),
        docs,
    ):
        candidates = candidates.join(
            filter_by_ids(details, memberships, "left_semi"), "doc_id"
        )
    return steps.keep(candidates)


def _link_candidate_groups(
    candidates: DataFrame, minhash: MinHash, steps: Steps
) -> DataFrame:
    """Return edges (`one`, `other`) that connect similar documents within each candidate group."""
    members = candidates.withColumn("leader", F.explode("leaders")).drop("leaders")
    group_weights = members.groupBy("leader").agg(F.sum("weight").alias("total"))
    large_groups = steps.keep(group_weights.filter(F.col("total") > _SMALL_BLOCK))
    members = salted_join(
        members, large_groups, "leader", "total", "doc_id", how="left"
    )

    num_blocks = _num_blocks(F.coalesce("total", F.lit(1)), _SMALL_BLOCK)
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    assigned_block = F.array(_assign_block(num_blocks))
    tile_ids = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        assigned_block
    )
    tiles = members.withColumn("tile", F.explode(tile_ids))
    edges = steps.keep(_link_tiles(tiles, F.col("doc_id"), F.lit(True), minhash))
    if not large_groups.count():
        return edges
    linked_members = edges.filter("with_leader AND one != leader").selectExpr(
        "leader", "one AS doc_id", "with_leader"
    )
    members = members.filter("total IS NOT NULL AND doc_id != leader").join(
        linked_members, ["leader", "doc_id"], "left"
    )
    return edges.unionByName(
        _link_unmatched_members(members, candidates, minhash, steps)
    )


def _link_unmatched_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, steps: Steps
) -> DataFrame:
    """Compare members not yet linked to their leader with every other member they could match.

    A member's `standing` is 'linked' (connected to the leader), 'open' (unmatched) or 'aloof' (unmatched, with
    'aloof' pairs pruned). Only 'open' members need to be compared with others of the same status.
    """
    members = members.withColumn(
        "standing", F.when(F.col("with_leader"), "linked").otherwise("open")
    )
    block_counts = steps.keep(_count_blocks(members))
    rare_group_edges = []
    if (
        oversized_groups := block_counts.filter(F.col("open") > _FEW_BLOCKS).select(
            "leader", "size"
        )
    ).count():
        members = salted_join(
            members, oversized_groups, "leader", "size", "doc_id", how="left"
        )
        in_oversized_group = F.col("size").isNotNull()
        member_ids = steps.keep(
            members.filter(in_oversized_group).select("doc_id").distinct()
        )
        member_docs = filter_by_ids(candidates, member_ids, "left_semi")
        rare_groups = steps.keep(_group_by_rare_shingles(member_docs, minhash))
        rare_group_edges.append(
            _link_rare_shingle_groups(rare_groups, member_docs, minhash)
        )
        # The counts are only valid for oversized groups, since shingles in other groups were not counted.
        with_counts = members.join(rare_groups, "doc_id", "left").withColumn(
            "own", F.when(in_oversized_group, F.col("own"))
        )
        members = _prune_members(with_counts.drop("size", "family"), minhash)
        block_counts = steps.keep(_count_blocks(members))
    members = salted_join(members, block_counts, "leader", "size", "doc_id")

    # Blocks are numbered consecutively by status: 'open', then 'linked', then 'aloof'.
    is_open = F.col("standing") == "open"
    is_linked = F.col("standing") == "linked"
    bounds = [
        F.expr(expr)
        for expr in ("0L", "open", "open + linked", "open + linked + aloof")
    ]
    first, end = (
        F.when(is_open, bounds[n])
        .when(is_linked, bounds[n + 1])
        .otherwise(bounds[n + 2])
        for n in (0, 1)
    )
    paired_blocks = F.concat(
        _range_array(bounds[0], F.when(is_open, end).otherwise(first)),
        _range_array(end, bounds[-1]),
    )
    tiles = members.withColumn("block", first + _assign_block(end - first)).withColumn(
        "partner", F.explode(paired_blocks)
    )
    tiles = tiles.withColumn(
        "tile",
        F.shiftleft(F.least("block", "partner"), 32) + F.greatest("block", "partner"),
    )
    label = F.when(is_linked, F.col("leader")).otherwise(F.col("doc_id"))
    block_pair_edges = _link_tiles(
        tiles, label, F.col("block") <= F.col("partner"), minhash
    )
    return reduce(DataFrame.unionByName, rare_group_edges, block_pair_edges)


def _count_blocks(members: DataFrame) -> DataFrame:
    """Return the `size` and the block count per status of each candidate group that has unmatched members."""
    count_exprs = (
        _num_blocks(
            F.sum(F.when(F.col("standing") == status, F.col("weight")).otherwise(0)),
            _LARGE_BLOCK,
        ).alias(status)
        for status in ("open", "linked", "aloof")
    )
    return (
        members.groupBy("leader")
        .agg(F.count("*").alias("size"), *count_exprs)
        .filter("open + aloof > 0")
    )


def _group_by_rare_shingles(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document's rare-shingle group (`family`) and its count of shingles exclusive to it (`own`).

    The group is the set of ids, including the document's, that exclusively shares the most of its rare shingles.
    Documents without rare shingles are omitted.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = minhash.shingle_sets(as_bytes(batch["text"]))
            shingles = np.concatenate(shingle_sets).view(np.int64)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), get_lengths(shingle_sets))
            capped_idx = np.argsort(shingles)[
                concat_ranges(0, np.unique(shingles, return_counts=True)[1])
                <= _MAX_FAMILY
            ]
            yield pa.record_batch(
                {"shingle": shingles[capped_idx], "doc_id": doc_ids[capped_idx]}
            )

    # _MAX_FAMILY + 1 postings are enough to show that a shingle is common, so cap them before the shuffle.
    postings = docs.select("doc_id", "text").mapInArrow(
        emit_postings, "shingle long, doc_id long"
    )
    ranked = postings.withColumn(
        "number", F.row_number().over(Window.partitionBy("shingle").orderBy("doc_id"))
    )
    by_shingle = ranked.filter(F.col("number") <= _MAX_FAMILY + 1).groupBy("shingle")
    rare_shingles = by_shingle.agg(
        F.sort_array(F.collect_list("doc_id")).alias("holders")
    ).filter(F.size("holders") <= _MAX_FAMILY)

    shared_counts = (
        rare_shingles.groupBy("holders")
        .count()
        .withColumn("doc_id", F.explode("holders"))
    )
    best_group = F.max(F.struct(F.size("holders") > 1, "count", "holders")).over(
        Window.partitionBy("doc_id")
    )
    exclusive_counts = shared_counts.withColumn("family", best_group["holders"]).filter(
        F.size(F.array_except("holders", "family")) == 0
    )
    return exclusive_counts.groupBy("doc_id", "family").agg(F.sum("count").alias("own"))


def _link_rare_shingle_groups(
    rare_groups: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Link similar documents within each rare-shingle group, using one tile per group."""
    distinct_groups = (
        rare_groups.select("family").filter(F.size("family") > 1).distinct()
    )
    tile_members = distinct_groups.selectExpr(
        "family[0] AS leader", "xxhash64(family) AS tile", "explode(family) AS doc_id"
    )
    return _link_tiles(
        tile_members.join(docs, "doc_id"), F.col("doc_id"), F.lit(True), minhash
    )


def _prune_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop members that cannot match any other, and mark those that cannot match each other as 'aloof'.

    This applies to pairs where neither is in the other's rare-shingle group. For a member with `n` shingles,
    `own` of them exclusive to its group, the intersection is at most `n - own` and the union is at least `n`
    plus the other's exclusive count. An 'aloof' member can only match a document with fewer exclusive shingles
    than it has, so two such members cannot match each other.
    """
    num_shingles = F.col("n_shingles")
    num_exclusive = F.zeroifnull("own")

    def can_match(other_exclusive: Column | int) -> Column:
        return 100 * (num_shingles - num_exclusive) >= minhash.min_percent * (
            num_shingles + other_exclusive
        )

    status = F.when(
        (F.col("standing") == "open") & ~can_match(num_exclusive), "aloof"
    ).otherwise(F.col("standing"))
    return members.filter(can_match(0)).withColumn("standing", status)


def _link_tiles(
    tiles: DataFrame, label: Column, left: Column, minhash: MinHash
) -> DataFrame:
    """Cluster each tile and return an edge from every merged label to the minimum label of its cluster."""

    def link_tile(tile: pa.Table) -> pa.Table:
        leader = tile["leader"][0].as_py()
        labels = tile["label"].to_numpy()
        signatures = np.frombuffer(
            b"".join(as_bytes(tile["signature"])), "<u2"
        ).reshape(len(labels), -1)
        merged = minhash.merge_alike(
            as_bytes(tile["text"]), signatures, labels, tile["left"].to_numpy()
        )
        labels, first_idx = np.unique(labels, return_index=True)
        merged = merged[first_idx]
        in_leader_cluster = np.isin(merged, merged[labels == leader])
        is_linked = np.isin(merged, merged[merged != labels])
        edges = {
            "leader": np.full(len(labels), leader),
            "one": labels,
            "other": merged,
            "with_leader": in_leader_cluster,
        }
        return pa.table({name: values[is_linked] for name, values in edges.items()})

    tile_members = tiles.select(
        "leader", "tile", label.alias("label"), left.alias("left"), "signature", "text"
    )
    return tile_members.groupBy("leader", "tile").applyInArrow(
        link_tile, "leader long, one long, other long, with_leader boolean"
    )


def _num_blocks(weight: Column, block_weight: int) -> Column:
    return F.ceil(weight / block_weight)


def _range_array(first: Column, end: Column) -> Column:
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array())


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)
