from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import with_conflicting_columns
from tillflow.llm import queries
from tillflow.llm.neighbours import build_index, search_index


def embeddings(spark, rows: list[tuple]):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def collect_ranked_neighbours(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours_by_query = defaultdict(list)
    for query_id, rank, *neighbour in sorted(result_df.collect()):
        neighbours_by_query[query_id].append(tuple(neighbour))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def compute_recall(neighbours_by_query: dict, matrix: np.ndarray) -> float:
    """Compute recall@20 against exact search. Vector ids must be row indices into `matrix`."""
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = matrix @ matrix[query_id]
        ids = [vec_id for vec_id, _ in neighbours]
        assert len(set(ids) - {query_id}) == 20 and neighbours == sorted(
            neighbours, key=lambda x: (-x[1], x[0])
        )
        assert [score for _, score in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        hits += (scores[ids] >= np.sort(np.delete(scores, query_id))[-20] - 1e-9).sum()
    return hits / (20 * len(neighbours_by_query))


@pytest.mark.parametrize("shape", ["uneven lengths", "a third in one cluster"])
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, 32))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(sigma=0.5, size=(6_000, 1))
    else:
        matrix[::3] = matrix[0] + 0.05 * matrix[::3]
    vectors = embeddings(spark, list(enumerate(matrix)))
    index = build_index(vectors, shard_rows=2_000)
    actual = collect_ranked_neighbours(
        search_index(index, vectors.filter("vec_id % 50 = 0"), block_rows=60)
    )
    assert (
        index.count() == 3
        and len(actual) == 120
        and compute_recall(actual, matrix) >= 0.95
    )


def test_handles_ties_few_candidates_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr("tillflow.llm.neighbours._FAN_OUT", 2)
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -5]),
        (4, [2, 5]),
        (4, [2, 5]),
        (4, [1, 9]),
        (5, [-1e150, 0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, np.nan]),
        (10, [np.inf, 1]),
        (11, []),
        (None, [9, 9]),
    ]
    vectors = embeddings(
        spark, [*valid_rows, *invalid_rows, (12, [1, 1, 1]), (13, [1, 2, 3]), (14, [7])]
    )
    actual = collect_ranked_neighbours(
        search_index(build_index(vectors, shard_rows=1), vectors, block_rows=2)
    )
    assert set(actual) == {1, 2, 3, 4, 5, 12, 13}
    assert actual[1] == [(2, 2), (3, 2), (4, 2), (5, -1e150)] and actual[12] == [
        (13, 6)
    ]


def test_breaks_ties_between_identical_vectors_by_lowest_id(spark):
    vectors = embeddings(spark, [(n, [1, 2]) for n in range(500)])
    actual = collect_ranked_neighbours(
        search_index(
            build_index(vectors, shard_rows=200), vectors.filter("vec_id = 1"), count=3
        )
    )
    assert actual == {1: [(0, 5), (2, 5), (3, 5)]}


def test_handles_empty_index_or_queries(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        search_index(build_index(empty_df), single_row_df).isEmpty()
        and search_index(build_index(single_row_df), empty_df).isEmpty()
    )


def test_query_recall_meets_threshold(spark, corpus_dir):
    matrix = np.array(
        pq.read_table(corpus_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    actual = collect_ranked_neighbours(queries.nearest_neighbours(spark, corpus_dir))
    assert (
        list(actual) == list(range(0, len(matrix), 20))
        and compute_recall(actual, matrix) >= 0.95
    )
