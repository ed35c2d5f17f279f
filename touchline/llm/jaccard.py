"""Near-duplicate clustering using an exact Jaccard join of word shingles, blocked on parity sketches.

No stage materializes all pairs in a cluster, so a cluster may cover any fraction of the corpus:

1. Compute coarse sketches of all documents and count them by signature. A document with enough unique
   signatures cannot have a match. Only the remaining *candidates* keep their shingle sets, and identical
   sets are deduplicated into one *node*.
2. Compute finer sketches of the nodes. By the pigeonhole principle, two similar sets share the bucket of one
   of their rarest signatures, so the buckets of common lines and passages can be skipped.
3. Assign each node an *anchor*, the smallest node in its buckets. Comparing nodes with the same anchor
   connects most clusters.
4. Compare only the buckets that still span multiple components, in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.arrays import (
    Batches,
    sizes_to_bounds,
    pack_bytes,
    unpack_bytes,
    rebatch_by_key,
)
from touchline.llm.parity import (
    Tile,
    block_signatures,
    count_overlaps,
    shingle_sets,
    find_spanning_links,
)
from touchline.llm.storage import Materializer, with_join_hint, materialize, workspace
from touchline.llm.texts import select_id_and_text, slice_batches
from touchline.operators.graph import connected_components
from touchline.operators.ordering import top_n_per_group
from touchline.operators.skew import find_hot_keys, lookup_join, salted_join

# Blocks per shingle in which matching sets may differ. Higher values better separate documents that share
# text, but produce more rows.
_COARSE, _FINE = 1.2, 3.0

_SKETCH_SCHEMA = "key long, band long, needed long, spare long, signatures array<long>"

# Must exceed the number of size bands.
_BANDS = 64

# Minimum weight of a set, in shingles, when sizing chunks. This bounds the number of pairs per tile.
_MIN_WEIGHT = 1024


def near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    chunk_shingles: int = 2**19,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    A document's shingle set holds its distinct ``width``-word n-grams, after lowercasing A to Z and splitting
    on ASCII whitespace. A document with fewer words forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``percent`` percent. There are no false negatives, and every link used is
    verified against the full sets, which store shingles as 64-bit hashes. A task compares two chunks of about
    ``chunk_shingles`` shingles at a time.

    With ``count_links``, ``n_links`` is the exact number of other documents linked to each document. Pairs
    are still not materialized, but all distinct texts in a cluster are compared, at quadratic cost.

    A null, empty or blank text has an empty set and no links. Every row is a separate document, even if its
    id is duplicated or null; a null id is never chosen to label a component. Other columns are ignored, and
    empty input returns no rows. This function is evaluated eagerly.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    texts = select_id_and_text(documents)
    with workspace(documents.sparkSession) as store:
        sets = _build_shingle_sets(
            texts, store(_find_candidate_ids(texts, width, percent)), width
        )
        sets = store(sets.withColumn("node", monotonically_increasing_id()))
        candidates = sets.filter(col("digest").isNotNull())
        order_by = [asc_nulls_last("doc_id"), "node"]
        nodes = store(
            top_n_per_group(candidates, ["digest"], order_by, 1, "place").drop("place")
        )
        members = store(_build_bucket_members(nodes, percent, store))
        anchors = store(_assign_anchors(members, nodes))
        links = store(
            _compare_tiles(
                _build_initial_tiles(anchors, chunk_shingles, store), nodes, percent
            )
        )
        components = store(_find_connected_components(links))
        tiles = _build_remaining_tiles(
            members, _with_component(anchors, components), chunk_shingles, store
        )
        new_links = store(_compare_tiles(tiles, nodes, percent))
        if not new_links.isEmpty():
            components = store(_find_connected_components(links.union(new_links)))

        labelled = store(
            _with_component(nodes.select("node", "doc_id", "digest"), components)
        )
        component_ids = store(
            labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        resolved, columns = lookup_join(labelled, component_ids, ["component"]), [
            "doc_id",
            "n_shingles",
            "component_id",
        ]
        if count_links:
            counts = _compute_link_counts(
                members, nodes, candidates, percent, chunk_shingles, store
            )
            resolved, columns = resolved.join(counts.hint("merge"), "node"), [
                *columns,
                "n_links",
            ]
        by_digest = store(resolved.select("digest", *columns[2:]))
        clustered = lookup_join(
            candidates.select("doc_id", "n_shingles", "digest"), by_digest, ["digest"]
        )
        singletons = sets.filter("digest IS NULL").selectExpr(
            "*", "doc_id AS component_id", "0 AS n_links"
        )
        return materialize(
            singletons.select(*columns).union(clustered.select(*columns))
        )


def _find_candidate_ids(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ids of documents that may have a near-duplicate, plus any non-unique ids."""
    sketches = texts.mapInArrow(partial(_sketch_texts, width, percent), _SKETCH_SCHEMA)
    # Append a unique sentinel signature so a sketch is counted even if all its real signatures are shared.
    signatures = sketches.select(
        explode(array_append("signatures", xxhash64("key", "band"))).alias("signature"),
        "key",
        (col("needed") * _BANDS + col("band")).alias("sketch"),
    )
    signature_counts = signatures.groupBy("signature").agg(
        count("*").alias("holders"),
        F.max("key").alias("doc_id"),
        F.max("sketch").alias("sketch"),
    )
    unique_counts = (
        signature_counts.filter("holders = 1").groupBy("doc_id", "sketch").count()
    )
    candidates = unique_counts.filter(f"count - 1 < sketch div {_BANDS}")
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1")
    return candidates.select("doc_id").union(duplicate_ids.select("doc_id")).distinct()


def _build_shingle_sets(
    texts: DataFrame, candidate_ids: DataFrame, width: int
) -> DataFrame:
    """Return every document's shingle count, plus the shingle set and its digest for candidates."""
    ids = with_join_hint(candidate_ids).select(
        col("doc_id").alias("suspect_id"), lit(True).alias("suspect")
    )
    flagged = texts.join(ids, col("doc_id").eqNullSafe(col("suspect_id")), "left").drop(
        "suspect_id"
    )
    schema = "doc_id long, n_shingles long, digest string, shingles binary"
    return flagged.mapInArrow(partial(_shingle_batches, width), schema)


def _build_bucket_members(
    nodes: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Return each ``node``'s rarest signatures, if shared, with the bucket's smallest node as ``cell``.

    This is prefix filtering: all nodes rank signatures in the same order, so the rarest signature shared by
    two matching nodes is retained for both.
    """
    sketches = nodes.select("node", "shingles").mapInArrow(
        partial(_sketch_nodes, percent), _SKETCH_SCHEMA
    )
    signatures = sketches.select(
        explode("signatures").alias("signature"),
        col("key").alias("node"),
        "band",
        "spare",
    )
    buckets = signatures.groupBy("signature").agg(
        count("*").alias("holders"), F.min("node").alias("cell")
    )
    buckets = store(buckets.filter("holders > 1"))
    hot_keys = find_hot_keys(buckets, ["signature"], "holders")
    shared = salted_join(
        signatures, buckets, ["signature"], hot=hot_keys, null_safe=False
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), "signature"
    )
    ranked = shared.withColumn("place", row_number().over(frequency_window))
    return ranked.filter("place > spare").select("signature", "cell", "holders", "node")


def _assign_anchors(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its anchor (``home``), ``weight`` and total bucket size (``company``)."""
    anchors = members.groupBy("node").agg(
        F.min("cell").alias("home"), F.sum("holders").alias("company")
    )
    return _with_weight(anchors, nodes)


def _build_initial_tiles(
    anchors: DataFrame, chunk_shingles: int, store: Materializer
) -> DataFrame:
    """Group nodes by anchor and hash-partition each group into chunks.

    The anchor and the node with the largest total bucket size are replicated to every chunk. The latter is
    likely to be the original text that the others were copied from.
    """
    cells = store(
        anchors.groupBy("home").agg(
            ceil(F.sum("weight") / chunk_shingles).alias("chunks"),
            F.max(struct("company", "node"))["node"].alias("centre"),
        )
    )
    regular_nodes = lookup_join(anchors, cells, ["home"]).filter(
        "node NOT IN (home, centre)"
    )
    chunks = cells.withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
    replicated_nodes = chunks.select(
        "home", "chunk", explode(array_distinct(array("home", "centre")))
    )
    assigned = regular_nodes.select(
        "home", _chunk_id("chunks").alias("chunk"), "node"
    ).union(replicated_nodes)
    return assigned.select(
        xxhash64("home", "chunk").alias("tile"), "node", col("node").alias("component")
    )


def _build_remaining_tiles(
    members: DataFrame, anchors: DataFrame, chunk_shingles: int, store: Materializer
) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but not a ``component``.

    These buckets are grouped into cells by their smallest anchor, so a cluster's sets are shuffled once.
    Nodes in a cell's largest component by weight need not be compared with each other. They form *inner*
    chunks, which are paired only with the *outer* chunks of the other nodes. Outer chunks are also paired
    with each other.
    """
    labelled = store(
        members.select("signature", "node").join(
            anchors.drop("company").hint("merge"), "node"
        )
    )
    buckets = labelled.groupBy("signature").agg(
        (F.min("component") < F.max("component")).alias("divided"),
        F.min("home").alias("cell"),
    )
    unresolved = lookup_join(
        labelled, store(buckets.filter("divided")), ["signature"], null_safe=False
    )
    cell_nodes = store(
        unresolved.select("cell", "node", "component", "weight").distinct()
    )
    weights = cell_nodes.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    cells = weights.groupBy("cell").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        ceil(F.max("weight") / chunk_shingles).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / chunk_shingles).alias("outer"),
    )
    is_inner = col("component") == col("heaviest")
    n_outer = col("outer")
    chunk = when(is_inner, n_outer + _chunk_id("inner")).otherwise(_chunk_id("outer"))
    partner_chunks = sequence(
        lit(0), n_outer - 1 + when(is_inner, 0).otherwise(col("inner"))
    )
    paired = lookup_join(cell_nodes, store(cells), ["cell"]).withColumn(
        "partner", explode(partner_chunks)
    )
    tile = xxhash64("cell", least(chunk, "partner"), greatest(chunk, "partner"))
    return paired.filter(chunk != col("partner")).select(
        tile.alias("tile"), "node", "component"
    )


def _compute_link_counts(
    members: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    percent: int,
    chunk_shingles: int,
    store: Materializer,
) -> DataFrame:
    """Compute ``n_links`` for each ``node``'s documents, using tiles that pair all chunks in a cell.

    A pair of nodes may share several cells but is counted only in the first, so each row includes the
    node's ``earlier`` cells.
    """
    copy_counts = candidates.groupBy("digest").agg(count("*").alias("copies"))
    node_sets = nodes.join(copy_counts.hint("merge"), "digest").select(
        "node", "copies", "shingles"
    )
    node_cells = members.groupBy("node").agg(
        sort_array(collect_set("cell")).alias("cells")
    )
    memberships = node_cells.select("*", posexplode("cells").alias("place", "cell"))
    earlier_cells = F.slice("cells", 1, "place").alias("earlier")
    memberships = store(
        _with_weight(memberships.select("node", "cell", earlier_cells), nodes)
    )
    cells = store(
        memberships.groupBy("cell").agg(
            ceil(F.sum("weight") / chunk_shingles).alias("chunks")
        )
    )
    partner_chunk = explode(sequence(lit(0), col("chunks") - 1)).alias("partner")
    paired = lookup_join(memberships, cells, ["cell"]).select(
        "*", _chunk_id("chunks").alias("chunk"), partner_chunk
    )
    tile = xxhash64("cell", least("chunk", "partner"), greatest("chunk", "partner"))
    partial_counts = _partition_by_tile(
        paired.withColumn("tile", tile), node_sets
    ).mapInArrow(partial(_count_tile_links, percent), "node long, n_links long")
    all_counts = partial_counts.union(node_sets.select("node", col("copies") - 1))
    return all_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _chunk_id(n_chunks_col: str) -> Column:
    return pmod(xxhash64("node"), n_chunks_col)


def _with_weight(df: DataFrame, nodes: DataFrame) -> DataFrame:
    weights = nodes.select(
        "node", greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    )
    return df.join(weights.hint("merge"), "node")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.hint("merge"), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _compare_tiles(tiles: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Return the links in each tile that connect nodes with different ``component`` labels."""
    partitioned = _partition_by_tile(tiles, nodes.select("node", "shingles"))
    return partitioned.mapInArrow(
        partial(_link_tiles, percent), "node long, other long"
    )


def _partition_by_tile(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    return (
        tiles.join(sets.hint("merge"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the representative node of its ``component``."""
    symmetric_edges = links.union(links.select("other", "node")).select(
        lit("").alias("graph"),
        col("node").cast("string").alias("team"),
        col("other").cast("string").alias("opponent"),
    )
    labelled = connected_components(symmetric_edges)
    return labelled.select(
        col("team").cast("long").alias("node"), col("component").cast("long")
    )


def _sketch_texts(
    width: int, percent: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row_indices, columns = block_signatures(
            *shingle_sets(batch["text"], width), percent, _COARSE
        )
        yield pa.record_batch({"key": batch["doc_id"].take(row_indices)} | columns)


def _sketch_nodes(percent: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="shingles"):
        row_indices, columns = block_signatures(*_unpack_sets(batch), percent, _FINE)
        yield pa.record_batch({"key": batch["node"].take(row_indices)} | columns)


def _shingle_batches(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, bounds = shingle_sets(batch["text"], width)
        sizes = np.diff(bounds)
        sets = pc.if_else(
            pc.and_(batch["suspect"], sizes > 0), pack_bytes(shingles, bounds), None
        )
        digests = pa.array(
            [
                packed and xxhash.xxh3_128_hexdigest(packed)
                for packed in sets.to_pylist()
            ],
            pa.string(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "shingles": sets,
            }
        )


def _link_tiles(percent: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, tile_bounds in rebatch_by_key(batches, "tile"):
        shingles, bounds = _unpack_sets(batch)
        nodes = batch["node"].to_numpy()
        components = batch["component"].to_numpy()
        links = []
        for start, stop in pairwise(tile_bounds.tolist()):
            sets = (
                shingles[bounds[start] : bounds[stop]],
                bounds[start : stop + 1] - bounds[start],
            )
            tile_links = find_spanning_links(*sets, components[start:stop], percent)
            links += [(start + src, start + dst) for src, dst in tile_links]
        endpoints = nodes[np.array(links, np.int64).reshape(-1, 2)]
        yield pa.record_batch({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _count_tile_links(percent: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, tile_bounds in rebatch_by_key(batches, "tile"):
        for rows in (
            batch[start:stop] for start, stop in pairwise(tile_bounds.tolist())
        ):
            tile = Tile(*_unpack_sets(rows), percent)
            link_counts = np.zeros(len(rows), np.int64)
            chunks, partner_chunks, copy_counts = (
                rows[name].to_numpy() for name in ("chunk", "partner", "copies")
            )
            cell_lists = rows["earlier"]
            earlier_cells = cell_lists.flatten().to_numpy(), sizes_to_bounds(
                cell_lists.value_lengths().to_numpy()
            )
            for i in range(len(rows) - 1):
                candidates = (
                    i + 1 + np.flatnonzero(chunks[i + 1 :] == partner_chunks[i])
                )
                matches = tile.partners(
                    i, candidates[count_overlaps(*earlier_cells, i, candidates) == 0]
                )
                link_counts[i] += copy_counts[matches].sum()
                link_counts[matches] += copy_counts[i]
            yield pa.record_batch({"node": rows["node"], "n_links": link_counts})


def _unpack_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = unpack_bytes(batch["shingles"])
    return data.view(np.uint64), bounds // 8
