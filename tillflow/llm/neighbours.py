"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import mix, offsets, concat_ranges
from tillflow.llm.frames import deduplicate_by_id
from tillflow.llm.hnsw import Graph
from tillflow.sources.scratch import materialize

_INDEX_SCHEMA = (
    "dimension int, shard long, vectors array<double>, neighbours array<int>, layer_sizes array<int>, "
    "vec_ids array<long>, copies array<long>"
)

# Maximum number of replicas of a shard or query block that a single task produces.
_FAN_OUT = 64


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, degree: int = 16, beam_width: int = 80
) -> DataFrame:
    """Build an index over (`vec_id`, `embedding`) rows, as a persistable table with one row per shard.

    Rows are hash-partitioned by id, so clusters of similar vectors cannot skew the shards. Each shard stores
    its graph as a flat `neighbours` array. Identical vectors share one node, which maps to multiple `vec_ids`.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component.
    Duplicate ids keep the greatest vector. Vectors of different dimensions are sharded separately.
    """
    if degree < 2:
        raise ValueError("a node needs at least two neighbours")

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        matrix = _to_matrix(shard["embedding"])
        _, first_idx, node_idx, copies = np.unique(
            matrix, return_index=True, return_inverse=True, return_counts=True, axis=0
        )
        node_hashes = mix(ids[first_idx].view(np.uint64))
        order = np.argsort(node_hashes)
        distinct_vectors = matrix[first_idx[order]]
        neighbours, layer_sizes = Graph.build(
            distinct_vectors, degree, beam_width
        ).flat()
        return pa.table(
            {
                "dimension": shard["dimension"][:1],
                "shard": shard["part"][:1],
                "vectors": [distinct_vectors.ravel()],
                "neighbours": [neighbours],
                "layer_sizes": [layer_sizes],
                "vec_ids": [
                    ids[np.argsort(node_hashes[node_idx.ravel()], kind="stable")]
                ],
                "copies": [copies[order]],
            }
        )

    partitioned, _ = _partition_vectors(vectors, shard_rows)
    return materialize(
        partitioned.groupBy("dimension", "part").applyInArrow(
            build_shard, _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    beam_width: int = 128,
    block_rows: int = 4096,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's top `count` approximate neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Queries (`vec_id`, `embedding`) are cleaned like the indexed rows, then run in blocks against every shard of
    the same dimension. The score is the double-precision inner product of the original vectors, and ties go to
    the smaller id. If `exclude_self` is set, the row with the query's own id is excluded from its results.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                arrays = {
                    name: pair[name].values.to_numpy() for name in batch.schema.names
                }
                yield from _search_shard(count + exclude_self, beam_width, **arrays)

    queries, block_counts = _partition_vectors(queries, block_rows)
    blocks = queries.groupBy("dimension", "part")
    blocks = blocks.agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("block")
    ).select(
        "dimension",
        "part",
        F.col("block.vec_id").alias("query_ids"),
        F.flatten("block.embedding").alias("points"),
    )
    shard_counts = dict(index.groupBy("dimension").agg(F.max("shard") + 1).collect())
    join_keys = ["dimension", "shard", "part"]
    join_inputs = _replicate_rows(
        blocks, "part", "shard", shard_counts
    ), _replicate_rows(index, "shard", "part", block_counts)
    query_blocks, shards = (_repartition_fixed(df, *join_keys) for df in join_inputs)
    block_shard_pairs = query_blocks.join(shards.hint("merge"), join_keys).drop(
        *join_keys
    )
    candidates = block_shard_pairs.mapInArrow(
        search_batches, "query_id long, vec_id long, score double"
    )
    candidates = candidates.filter("query_id != vec_id") if exclude_self else candidates
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


def _search_shard(
    count: int,
    beam_width: int,
    query_ids: np.ndarray,
    points: np.ndarray,
    vectors: np.ndarray,
    neighbours: np.ndarray,
    layer_sizes: np.ndarray,
    vec_ids: np.ndarray,
    copies: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Search one shard for a block of queries, then rescore the nearest nodes in double precision."""
    points = points.reshape(len(query_ids), -1)
    vectors = vectors.reshape(len(copies), -1)
    candidates = Graph.from_flat(vectors, neighbours, layer_sizes).search(
        points, max(beam_width, 2 * count)
    )[:, : 2 * count]
    query_idx = np.nonzero(candidates >= 0)[0]
    node_idx = candidates[candidates >= 0]
    scores = np.zeros(len(node_idx))
    with np.errstate(over="ignore", invalid="ignore"):
        for query_coords, node_coords in zip(points.T, vectors.T):
            scores += query_coords[query_idx] * node_coords[node_idx]

    # Identical vectors tie on score, so only a node's smallest ids can be in the top results.
    ids_per_node = np.minimum(copies[node_idx], count)
    query_idx = np.repeat(query_idx, ids_per_node)
    scores = np.repeat(scores, ids_per_node)
    ids = vec_ids[concat_ranges(offsets(copies)[node_idx], ids_per_node)]
    top_idx = np.lexsort((ids, -scores, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < count
    ]
    yield pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": ids[top_idx],
            "score": scores[top_idx],
        }
    )


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the valid vectors with their `dimension` and hash partition (`part`), and partition counts by dimension."""
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = deduplicate_by_id(vectors, "vec_id", "embedding").filter(
        is_finite & is_nonzero
    )
    valid_vectors = valid_vectors.withColumn("dimension", F.size("embedding"))
    partition_counts = dict(
        valid_vectors.groupBy("dimension")
        .agg(F.ceil(F.count("*") / rows_per_partition))
        .collect()
    )
    partitioned = valid_vectors.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), _lookup_by_dimension(partition_counts))
    )
    return _repartition_fixed(partitioned, "dimension", "part"), partition_counts


def _replicate_rows(
    df: DataFrame, key_col: str, replica_col: str, counts: dict[int, int]
) -> DataFrame:
    """Replicate each row by its dimension's count, numbered in `replica_col`. Large fan-outs run in stages."""
    num_replicas = _lookup_by_dimension(counts)
    step = 1
    while step * _FAN_OUT < max(counts.values(), default=0):
        step *= _FAN_OUT
    df = df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1, F.lit(step)))
    )
    while step > 1:
        last = F.least(F.col(replica_col) + step, num_replicas) - 1
        step = step // _FAN_OUT
        df = _repartition_fixed(df, key_col, replica_col).withColumn(
            replica_col, F.explode(F.sequence(replica_col, last, F.lit(step)))
        )
    return df


def _lookup_by_dimension(counts: dict[int, int]) -> Column:
    entries = [
        F.lit(value).cast("long")
        for entry in (counts or {0: 1}).items()
        for value in entry
    ]
    return F.create_map(*entries)[F.col("dimension").cast("long")]


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so that AQE does not coalesce these small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
