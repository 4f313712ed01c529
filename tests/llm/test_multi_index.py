"""Tests comparing multi-index nearest-neighbour search with exact search."""

import math

import numpy as np
import pytest

from farelake.llm.jobs import similar_embeddings
from farelake.llm.multi_index import (
    build_index,
    cells_by_distance,
    find_nearest_neighbours,
    search,
    estimate_visits_for_recall,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import sample_rows, with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def brute_force_neighbors(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, start=1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_and_scores_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in sample_rows(sample_dir, "embeddings")
    }
    actual = collect_tuples(similar_embeddings(spark, sample_dir))
    expected = brute_force_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )


def test_clustered_vectors_reach_high_recall_with_few_visits(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=6000)] + 0.2 * rng.normal(
        size=(6000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    index = build_index(df, sample_rows=1000)
    visits = estimate_visits_for_recall(index, df.filter("vec_id < 200"), 10, 0.96)
    actual = collect_tuples(
        search(
            index,
            df.filter("vec_id >= 5800"),
            10,
            visits,
            block_rows=500,
            block_queries=70,
        )
    )
    assert index.entries.count() == len(vectors)
    assert visits < len(vectors) / 4
    assert (
        recall(actual, brute_force_neighbors(vectors, list(range(5800, 6000)), 10))
        >= 0.9
    )


def test_skewed_cell_spans_blocks_and_ties_break_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(300, 7)).tolist()
    vectors = {
        vec_id: points[0] if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(points)
    }
    df = embeddings(spark, vectors.items())
    actual = search(
        build_index(df), df.filter("vec_id < 12"), 5, visits=len(vectors), block_rows=30
    )
    assert_same_rows(actual, brute_force_neighbors(vectors, list(range(12)), 5))


def test_cells_by_distance_yields_each_cell_once_ordered_by_summed_distance():
    first_distances, second_distances = (
        np.random.default_rng(3).integers(6, size=(2, 9)).astype(float)
    )
    cells = list(cells_by_distance(first_distances, second_distances))
    assert sorted(cells) == list(range(81))
    assert (
        np.diff(np.add.outer(first_distances, second_distances).ravel()[cells]) >= 0
    ).all()


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, [*enumerate(invalid_vectors, start=10), *valid_vector_rows])
    expected = [
        (1, 1, 3, 2.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -3.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 0.0),
    ]
    assert_same_rows(find_nearest_neighbours(df, df, 20), expected)


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert find_nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows), 20
    ).isEmpty()
