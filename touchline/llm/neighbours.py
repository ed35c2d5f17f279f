"""Approximate nearest neighbour search by cosine similarity, using an NN-descent graph and beam search.

Graph construction and search are both iterative joins, so the vectors and the graph stay distributed.
Identical vectors share one *node*. Both phases use quantized codes of one byte per component, and the search
candidates are reranked on the original vectors. See Dong, Charikar and Li, "Efficient k-nearest neighbor
graph construction for generic similarity measures", 2011.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    every,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    size,
    some,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.neighbour_tasks import decode, encode, enter, expand, introduce
from touchline.llm.storage import materialize, workspace
from touchline.operators.ordering import top_n_per_group
from touchline.operators.skew import find_hot_keys, salted_join

# Lower and upper bounds on cosine similarity, with a margin for rounding error.
_LOWEST, _HIGHEST = -2.0, 2.0

# Rescale vectors whose largest absolute component is outside this range, or squaring could under- or overflow.
_SAFE_MAGNITUDE_RANGE = 1e-100, 1e100

# Graph initialization: the number of random groups per node, and the group size as a multiple of the degree.
_RANDOM_GROUPS, _RANDOM_GROUP_DEGREES = 2, 4

# Maximum number of candidates that a neighbourhood proposes for each of its nodes per round.
_CANDIDATES_PER_NODE = 2

# The number of nearest entry nodes a search starts from, and the size limit of the broadcast entry node sample.
_STARTS, MAX_ENTRY_NODES = 4, 4096

_CANDIDATE_SCHEMA = "node long, neighbour long, score float"
_SEARCH_HIT_SCHEMA = "query long, node long, score float"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class NeighbourGraph(NamedTuple):
    """A graph index: ``rows`` holds ``vec_id, vector, node`` and ``links`` holds each node's adjacency list.

    A node's ``neighbours`` are stored with their codes, so each search step needs only a single join.
    """

    rows: DataFrame
    links: DataFrame
    entries: DataFrame
    dimensions: int


def build_neighbour_graph(
    vectors: DataFrame, degree: int = 32, max_rounds: int = 12, tolerance: float = 0.1
) -> NeighbourGraph:
    """Index all rows of ``vec_id, embedding`` and materialize the index in the shared folder.

    Each node is initialized with its ``degree`` nearest nodes from a few random groups. Each round joins the
    links with the vectors, compares the neighbours of each node pairwise, and keeps the top links per node.
    Iteration stops once the fraction of new links is at most ``tolerance``. A hub's neighbourhood is capped
    at its nearest ``2 * degree`` links.

    A row is skipped if its id is null, or if its vector is null, empty or zero or has a null or
    non-finite component. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """
    rows = materialize(_filter_valid_vectors(vectors))
    dimensions = rows.agg(F.max(size("vector"))).first()[0] or 1
    with workspace(vectors.sparkSession) as checkpoint:
        nodes = checkpoint(_encode_vectors(rows, dimensions))
        num_nodes = nodes.count()
        graph = checkpoint(
            _select_top_links(
                _generate_random_candidates(nodes, num_nodes, degree).withColumn(
                    "fresh", lit(True)
                ),
                degree,
            )
        )
        for _ in range(max_rounds):
            candidates = _local_join(
                _build_neighbourhoods(graph, nodes, degree), _CANDIDATES_PER_NODE
            )
            existing = graph.withColumn("fresh", lit(False))
            graph = checkpoint(
                _select_top_links(
                    existing.unionByName(candidates.withColumn("fresh", lit(True))),
                    degree,
                )
            )
            if graph.filter("fresh").count() <= tolerance * num_nodes * degree:
                break
        neighbourhoods = _build_neighbourhoods(graph, nodes, degree).groupBy("pivot")
        links = neighbourhoods.agg(
            collect_list(struct("node", "code")).alias("neighbours")
        )
        # Node ids are hashes, so taking the lowest ones gives a random sample.
        entries = nodes.orderBy("node").limit(
            min(math.isqrt(num_nodes) + 1, MAX_ENTRY_NODES)
        )
        return NeighbourGraph(
            rows,
            materialize(links.toDF("node", "neighbours")),
            materialize(entries),
            dimensions,
        )


def search_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = 5, beam: int = 256
) -> DataFrame:
    """Find the approximate ``k`` nearest rows for each ``vec_id, embedding`` query, excluding its own id.

    Each query keeps its top ``beam`` visited nodes, starting from the nearest entry nodes and from its own
    node if it is indexed. Each step expands the newly added nodes, until the top quarter of the beam has
    no new nodes. A wider beam improves recall at a higher cost.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``; ties go
    to the smaller id. Queries that would be invalid for indexing produce no rows, and neither does an empty
    index. Duplicate rows count once, and an id with several vectors is scored by the nearest one.
    """
    spark = queries.sparkSession
    beam = max(beam, k + 1)
    entry_table = graph.entries.toArrow().sort_by("node")
    if not len(entry_table):
        return spark.createDataFrame([], _RESULT_SCHEMA)
    codes = entry_table["code"].combine_chunks()
    entries = spark.sparkContext.broadcast(
        (entry_table["node"].to_numpy(), *decode(codes))
    )
    with workspace(spark) as checkpoint:
        valid_queries = checkpoint(_filter_valid_vectors(queries))
        query_codes = checkpoint(
            _encode_vectors(valid_queries, graph.dimensions).withColumnRenamed(
                "node", "query"
            )
        )
        self_hits = query_codes.select("query", "query", lit(_HIGHEST).cast("float"))
        initial_hits = query_codes.mapInArrow(
            partial(enter, entries, _STARTS), _SEARCH_HIT_SCHEMA
        ).union(self_hits)
        beams = checkpoint(
            _select_beams(
                initial_hits.withColumn("fresh", lit(True)), query_codes, beam
            )
        )
        while not (frontier := beams.filter("fresh AND improving")).isEmpty():
            frontier_links = salted_join(
                frontier.select("query", "code", "floor", "node"), graph.links, ["node"]
            )
            candidates = (
                frontier_links.drop("node")
                .mapInArrow(expand, _SEARCH_HIT_SCHEMA)
                .withColumn("fresh", lit(True))
            )
            visited = beams.select("query", "node", "score", lit(False).alias("fresh"))
            beams = checkpoint(
                _select_beams(visited.unionByName(candidates), query_codes, beam)
            )
        nearest = checkpoint(
            _rerank_candidates(
                beams.select("query", "node"), valid_queries, graph.rows, k + 1
            )
        )
        query_ids = valid_queries.select(
            col("node").alias("query"), col("vec_id").alias("query_id")
        ).distinct()
        matches = salted_join(query_ids, nearest, ["query"]).filter(
            "vec_id != query_id"
        )
        scores = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_n_per_group(
            scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return materialize(ranked.select("query_id", "rank", "vec_id", "score"))


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    rescaled = transform(embedding, lambda component: try_divide(component, max_abs))
    vector = when(max_abs.between(*_SAFE_MAGNITUDE_RANGE), embedding).otherwise(
        rescaled
    )
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    rows = rows.withColumns(
        {"norm": sqrt(_dot("vector", "vector")), "node": xxhash64("vector")}
    )
    has_no_nulls = col("vec_id").isNotNull() & forall(
        "vector", lambda component: component.isNotNull()
    )
    return rows.filter(has_no_nulls & (col("norm") > 0) & (col("norm") < math.inf))


def _encode_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    distinct = top_n_per_group(rows, ["node"], ["vec_id"], 1, "place").select(
        "node", "vector"
    )
    return distinct.mapInArrow(partial(encode, dimensions), "node long, code binary")


def _generate_random_candidates(
    nodes: DataFrame, num_nodes: int, degree: int
) -> DataFrame:
    num_groups = max(num_nodes // (_RANDOM_GROUP_DEGREES * degree), 1)
    group_ids = [
        pmod(xxhash64(lit(seed), "node"), num_groups) + seed * num_groups
        for seed in range(_RANDOM_GROUPS)
    ]
    members = nodes.withColumn("pivot", explode(array(*group_ids)))
    return _local_join(
        members.withColumns({"floor": lit(_LOWEST), "fresh": lit(True)}), degree
    )


def _local_join(members: DataFrame, candidates_per_node: int) -> DataFrame:
    sorted_members = members.repartition("pivot").sortWithinPartitions("pivot", "node")
    return sorted_members.mapInArrow(
        partial(introduce, candidates_per_node), _CANDIDATE_SCHEMA
    )


def _select_top_links(links: DataFrame, limit: int) -> DataFrame:
    """Return each node's top links, deduplicated. A link is ``fresh`` only if all its duplicates are.

    The limit is also applied before the shuffle. Ties are broken pseudo-randomly to avoid favouring any node.
    """
    tiebreaker = col("node").bitwiseXOR(col("neighbour"))
    rank = dense_rank().over(
        Window.partitionBy("node").orderBy(desc("score"), tiebreaker)
    )
    top_links = (
        links.withColumn("place", rank)
        .filter(col("place") <= limit)
        .groupBy("node", "neighbour")
    )
    return top_links.agg(F.max("score").alias("score"), every("fresh").alias("fresh"))


def _build_neighbourhoods(graph: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    """Return the forward and reverse neighbours of each ``pivot``, with their codes and lowest link scores."""
    reverse_links = graph.withColumns(
        {"node": col("neighbour"), "neighbour": col("node")}
    )
    members = _select_top_links(graph.unionByName(reverse_links), 2 * degree).select(
        "node", "neighbour", "fresh"
    )
    min_score = when(count("*") >= degree, F.min("score")).otherwise(
        lit(_LOWEST).cast("float")
    )
    node_details = nodes.join(
        graph.groupBy("node").agg(min_score.alias("floor")).hint("merge"), "node"
    )
    hot_keys = find_hot_keys(reverse_links, ["node"])
    return salted_join(
        members.toDF("pivot", "node", "fresh"), node_details, ["node"], hot=hot_keys
    )


def _select_beams(
    candidates: DataFrame, query_codes: DataFrame, beam: int
) -> DataFrame:
    """Return each query's top nodes, with its code, score threshold (``floor``) and ``improving`` flag."""
    grouped = candidates.repartition("query").groupBy("query", "node")
    deduplicated = grouped.agg(
        F.max("score").alias("score"), every("fresh").alias("fresh")
    )
    top_nodes = top_n_per_group(
        deduplicated, ["query"], [desc("score"), "node"], beam, "place"
    )
    min_score = when(col("place") == beam, col("score")).otherwise(
        lit(_LOWEST).cast("float")
    )
    is_new_top_node = col("fresh") & (col("place") <= beam // 4 + 1)
    window = Window.partitionBy("query")
    beams = top_nodes.withColumns(
        {
            "floor": F.max(min_score).over(window),
            "improving": some(is_new_top_node).over(window),
        }
    )
    return beams.join(query_codes.hint("merge"), "query")


def _rerank_candidates(
    candidates: DataFrame, queries: DataFrame, rows: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` candidate ids per ``query`` by cosine similarity of the original vectors.

    Identical vectors tie, so only the lowest ``limit`` ids of each node can qualify.
    """
    rank = dense_rank().over(Window.partitionBy("node").orderBy("vec_id"))
    eligible_rows = (
        rows.withColumn("place", rank)
        .filter(col("place") <= limit)
        .dropDuplicates(["node", "vec_id"])
    )
    query_vectors = top_n_per_group(queries, ["node"], ["vec_id"], 1, "place").select(
        "node", "vector", "norm"
    )
    pairs = salted_join(candidates, eligible_rows, ["node"]).join(
        query_vectors.toDF("query", "probe", "probe_norm").hint("merge"), "query"
    )
    cosine = _dot("probe", "vector") / (col("probe_norm") * col("norm"))
    scores = pairs.groupBy("query", "vec_id").agg(F.max(cosine).alias("score"))
    return top_n_per_group(
        scores, ["query"], [desc("score"), "vec_id"], limit, "place"
    ).drop("place")
