"""Detect near-duplicates with SimHash fingerprints and a range join over per-segment bit counts.

Each fingerprint is split into 32 two-bit segments, whose popcounts form a point in 32 dimensions. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Grid bucketing generates candidate pairs, the lower bound prunes
most of them, and the rest are verified by exact Hamming distance. Wider segments would not scale: their
popcounts cluster around the mean, so the number of candidates would grow quadratically with corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from driftline.joins import skewed_lookup_join
from driftline.llm.texts import (
    split_batch_by_size,
    content_hash,
    map_texts,
    match_documents,
)
from driftline.operators.graphs import connected_components
from driftline.sources.scratch import materialize, materialize_counting

_SEED = 42
_N_AXES = 32
_EVEN_BITS_MASK = 0x5555555555555555
_MEMBERS_PER_CHUNK = 1 << 15
_SHINGLES_PER_CHUNK = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance `max_distance`.
    Texts with no words, including nulls, have fingerprint zero and are linked as usual. Long texts are not
    truncated. `component_id` ignores null ids and is null only if every id in the group is null. Duplicate rows
    are preserved, other columns are ignored regardless of name, and empty input produces empty output.
    """
    doc_components = _assign_components(docs, shingle_words, max_distance)
    component_ids = materialize(
        doc_components.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return skewed_lookup_join(doc_components, component_ids, "root").select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Groups match `find_near_duplicate_groups`, so all null and empty texts fall into one group. The smallest
    content hash breaks ties on id, and exact duplicates are kept once. All columns are preserved, and extra
    columns may have any name.
    """
    doc_components = _assign_components(docs, shingle_words, max_distance)
    versions = materialize(
        doc_components.groupBy("root", "doc_id", "content_hash").count()
    )
    sort_key = struct(
        col("doc_id").isNull().alias("has_no_id"), "doc_id", "content_hash"
    )
    duplicate_groups = (
        versions.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.sum("count").alias("size"))
        .filter("size > 1")
    )
    flagged_versions = skewed_lookup_join(
        versions, materialize(duplicate_groups), "root"
    ).withColumn("stays", sort_key == col("first"))
    duplicate_keys, n_repeated = materialize_counting(
        flagged_versions.filter("NOT stays OR count > 1").select(
            "doc_id", "content_hash", "stays"
        ),
        col("stays"),
    )
    unique_docs = match_documents(docs, duplicate_keys, "anti")
    if not n_repeated:
        return unique_docs
    return unique_docs.union(
        match_documents(docs, duplicate_keys.filter("stays"), "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    axis_groups: int = 8,
    block_size: int = 1024,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_distance`.

    Axes are assigned round-robin to `axis_groups` groups. Points in range differ in at most `max_distance` groups,
    so they share a cell in the grid that is unbounded along those groups and has unit width along the others.
    The defaults give 28 grids of about 2^34 cells. More groups produce more grids with sparser cells.

    A cell with more than `block_size` points is split into blocks, and each pair of blocks (a tile) is processed
    independently. A tile emits fewer edges than it has points, regardless of how many pairs are in range.
    """
    if not 0 <= max_distance < axis_groups <= _N_AXES:
        raise ValueError(f"0 <= max_distance < axis_groups <= {_N_AXES} must hold")
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("point", _embed(col("fingerprint")))
    )
    grids = lit(_grid_masks(max_distance, axis_groups))
    cell_assignments = points.withColumn("grid", explode(grids)).select(
        "fingerprint",
        xxhash64("grid", col("point").bitwiseAND(col("grid"))).alias("cell"),
    )
    candidate_cells = cell_assignments.groupBy("cell").count().filter("count > 1")
    candidate_cells = materialize(
        candidate_cells.select(
            "cell", ceil(col("count") / block_size).alias("n_blocks")
        )
    )

    block = pmod(xxhash64("fingerprint"), col("n_blocks")) + 1
    other_block = col("other_block")
    tiles = (
        skewed_lookup_join(cell_assignments, candidate_cells, "cell")
        .withColumn("other_block", explode(sequence(lit(1), "n_blocks")))
        .groupBy("cell", least(block, other_block), greatest(block, other_block))
        .agg(
            collect_list(
                struct("fingerprint", _embed(col("fingerprint")).alias("point"))
            ).alias("members")
        )
    )

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_CHUNK
            ):
                yield _build_spanning_links(
                    *_find_pairs_within_distance(chunk["members"], max_distance)
                )

    return tiles.select("members").mapInArrow(link_tiles, "a bigint, b bigint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `content_hash`, `fingerprint` and `root` (its component's smallest fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = materialize(
        map_texts(
            docs.select("doc_id", content_hash("text"), "text"),
            lambda texts, _: {
                "fingerprint": [fingerprint(text, shingle_words) for text in texts]
            },
            "fingerprint bigint",
        )
    )
    roots = materialize(
        connected_components(link_fingerprints(fingerprints, max_distance)).toDF(
            "fingerprint", "root"
        )
    )
    doc_components = skewed_lookup_join(fingerprints, roots, "fingerprint", "left")
    return doc_components.withColumn("root", coalesce("root", "fingerprint"))


def _embed(fingerprints: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so Manhattan distance becomes Hamming distance."""
    low = fingerprints.bitwiseAND(_EVEN_BITS_MASK)
    high = shiftrightunsigned(fingerprints, 1).bitwiseAND(_EVEN_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _grid_masks(max_distance: int, axis_groups: int) -> np.ndarray:
    """Return one bitmask per grid, selecting the bits that determine a point's cell."""
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(_N_AXES)
            if axis % axis_groups not in unbounded_groups
        )
        for unbounded_groups in combinations(range(axis_groups), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _find_pairs_within_distance(
    tiles: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the fingerprint pairs within `max_distance` in each tile.

    Points are scanned in order of coordinate sum, since the sums of a matching pair differ by at most `max_distance`.
    """
    fingerprints, points = (
        field.to_numpy().view(np.uint64) for field in tiles.flatten().flatten()
    )
    tile_idx = np.repeat(np.arange(len(tiles)), tiles.value_lengths())
    sort_keys = tile_idx * 128 + np.bitwise_count(points)
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    points = points[order]
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)

    left_idx = np.arange(len(points))
    sources = []
    targets = []
    for offset in count(1):
        left_idx = left_idx[
            sort_keys[left_idx + offset] - sort_keys[left_idx] <= max_distance
        ]
        candidates = left_idx[
            np.bitwise_count(points[left_idx] ^ points[left_idx + offset])
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        sources.append(fingerprints[matches])
        targets.append(fingerprints[matches + offset])
        if not left_idx.size:
            return np.concatenate(sources).view(np.int64), np.concatenate(targets).view(
                np.int64
            )


def _build_spanning_links(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root fingerprint to the smallest fingerprint in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while a.size:
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    is_non_root = nodes != nodes[root]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})
