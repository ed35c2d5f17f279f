"""Tests for graph-based approximate nearest neighbour search against exact search."""

import math

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import create_df, read_table_rows
from touchline.llm import queries
from touchline.llm.neighbours import build_neighbour_graph, search_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(rows, query_rows, k=5):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], "f4").astype(float)
    for query_id, query_vector in query_rows:
        query_vector = np.array(query_vector, "f4").astype(float)
        scores = (vectors * query_vector).sum(axis=1) / (
            np.linalg.norm(vectors, axis=1) * np.linalg.norm(query_vector)
        )
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        )


def compute_recall(result, expected_rows):
    actual = {
        (query_id, vec_id): score for query_id, _, vec_id, score in collect_rows(result)
    }
    expected = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected_rows
    }
    assert len(actual) == len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected.keys()
    )
    return len(actual.keys() & expected.keys()) / len(expected)


def test_recall_on_sample_data(spark, sample_data):
    rows = read_table_rows(sample_data, "embeddings", "vec_id", "embedding")
    expected = find_exact_neighbours(rows, [row for row in rows if row[0] % 50 == 0])
    assert (
        compute_recall(queries.nearest_embeddings(spark, sample_data), expected) >= 0.98
    )


def test_recall_with_unseen_queries_hub_node_and_duplicate_vectors(spark):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.touchline.hotKeyRows", "100")
    random_vectors = rng.normal(size=(1000, 12))
    centre = rng.normal(size=12)
    vectors = [
        *random_vectors,
        centre,
        *(centre + rng.normal(0, 0.2, (500, 12))),
        *[random_vectors[0]] * 700,
    ]
    rows = [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    query_rows = rows[::50] + [(-i, rng.normal(size=12).tolist()) for i in range(1, 40)]
    graph = build_neighbour_graph(create_df(session, rows, VECTORS_SCHEMA), degree=12)
    assert graph.links.count() == 1501
    assert graph.links.filter("size(neighbours) NOT BETWEEN 12 AND 24").isEmpty()
    neighbours = search_neighbours(
        graph, create_df(session, query_rows, VECTORS_SCHEMA), beam=48
    )
    assert compute_recall(neighbours, find_exact_neighbours(rows, query_rows)) >= 0.9


def test_search_handles_invalid_vectors_ties_and_few_candidates(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [2.0, 0.0]),
        (-1, [-1.0, 1.0]),
        (9, [3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows[:-1],
        (9, [3.0]),
        valid_rows[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    graph = build_neighbour_graph(vectors)
    assert_rows(
        search_neighbours(graph, vectors), find_exact_neighbours(valid_rows, valid_rows)
    )
    assert collect_rows(search_neighbours(graph, vectors.limit(0))) == []


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_produces_no_neighbours(spark, rows):
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    assert (
        collect_rows(search_neighbours(build_neighbour_graph(vectors), vectors)) == []
    )


def test_search_handles_vectors_that_overflow_or_underflow_when_squared(spark):
    rows = [(1, [3.0, 4.0]), (2, [4e300, 3e300]), (3, [0.0, -1e-300]), (4, [0.0, 0.0])]
    vectors = create_df(spark, rows, "vec_id long, embedding array<double>")
    neighbours = (
        search_neighbours(build_neighbour_graph(vectors), vectors)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [(row.query_id, row.vec_id) for row in neighbours] == [
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 3),
        (3, 2),
        (3, 1),
    ]
    assert [round(row.score, 12) for row in neighbours] == [
        0.96,
        -0.8,
        0.96,
        -0.6,
        -0.6,
        -0.8,
    ]
