"""Near-duplicate detection and removal using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated, then sharded so that any two within the Hamming radius share at least one shard: when
split into radius + 2 blocks, they must match on at least two, and each pair of blocks has its own set of shards. Each
shard's fingerprints are indexed in a BK-tree, which is then probed with each of them.

An oversized shard is split into several trees of bounded size. These are joined to the shard's other parts, using a
broadcast if they fit within the broadcast limit. Trees of unsplit shards stay on the executors.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from newsflow.llm.bk_tree import build_forest, search_forest
from newsflow.llm.documents import DOCUMENT_KEY, document_key_columns, keep_documents
from newsflow.llm.tasks import (
    split_text_blocks,
    sizes_to_offsets,
    map_text,
    slice_by_size,
)
from newsflow.operators.graph import connected_components
from newsflow.operators.joins import join_lookup
from newsflow.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TREE_SIZE = 4096

_SEED = 42
_BITS = 64
_FINGERPRINTS_PER_BATCH = 100_000
_WHITE_SPACE = re.compile(rb"\s")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a ``bigint``.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, so ties give 0. A text with fewer than ``shingle_words`` words is a single shingle. Null
    text and text with no words give 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_text(
        text, lambda: partial(_compute_fingerprint, shingle_words), pa.int64()
    )


def find_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the component)
    and the ``DOCUMENT_KEY`` columns. Other columns are ignored. Texts with no words have fingerprint 0 and are linked
    like any other. Duplicate rows get the same result. ``component_id`` is null only if no member has an id.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed_df = materialize(
        documents_df.select("doc_id", fingerprint, *document_key_columns())
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("uses")
        )
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, max_distance, tree_size)
    )
    duplicates_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter(col("component").isNotNull() | (col("uses") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_df = duplicates_df.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("members")
    )
    lookup_df = join_lookup(
        duplicates_df, materialize(canonical_df), ["component"], uses=col("members")
    )
    df = join_lookup(
        hashed_df,
        lookup_df.select("fingerprint", "leader", "uses"),
        ["fingerprint"],
        uses=col("uses"),
    )
    return df.select(
        "doc_id",
        "fingerprint",
        coalesce("leader", "doc_id").alias("component_id"),
        *DOCUMENT_KEY,
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns unchanged.

    If different texts in a group share that id, all are kept. Duplicate rows are kept only once.
    """
    groups_df = find_near_duplicates(documents_df, shingle_words, max_distance)
    return keep_documents(
        documents_df,
        groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id"))),
    )


def link_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``.

    ``df`` must contain distinct fingerprints. Each task reduces its matches to a spanning forest to avoid emitting
    every pair in a dense cluster.
    """
    if not 0 <= max_distance <= _BITS - 2:
        raise ValueError(f"The distance must lie between 0 and {_BITS - 2} bits.")
    trees_df = materialize(_shard_trees(df, max_distance, tree_size))
    split_trees_df = trees_df.filter(col("parts") > 1)
    probes_df = split_trees_df.filter(col("part") > 0).select(
        "shard",
        explode(sequence(lit(0), col("part") - 1)).alias("part"),
        col("nodes").alias("probes"),
    )
    join_keys = ["shard", "part"]
    cross_part_df = join_lookup(
        probes_df.repartition(*join_keys),
        split_trees_df,
        join_keys,
        uses=col("parts") - col("part"),
    )
    searches_df = (
        trees_df.withColumn("probes", col("nodes"))
        .unionByName(cross_part_df)
        .select("nodes", "parents", "probes")
    )
    return searches_df.mapInArrow(
        partial(_search_trees, max_distance), "a bigint, b bigint"
    )


def _shard_trees(
    distinct_df: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Shard the fingerprints and return one row per BK-tree.

    A typical shard holds ``tree_size / 8`` fingerprints. Shards over ``tree_size`` are split evenly into ``parts``.
    """
    n_shards = max(1, math.ceil(8 * distinct_df.count() / tree_size))
    fingerprint = col("fingerprint")
    shard_ids = [
        pmod(xxhash64(fingerprint.bitwiseAND(lit(mask))), lit(n_shards))
        + mask_idx * n_shards
        for mask_idx, mask in enumerate(_block_masks(max_distance))
    ]
    sharded_df = distinct_df.select(
        "fingerprint", explode(array(*shard_ids)).alias("shard")
    )
    part_counts_df = sharded_df.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("parts")
    )
    oversized_df = materialize(part_counts_df.filter(col("parts") > 1))
    return (
        join_lookup(
            sharded_df,
            oversized_df,
            ["shard"],
            uses=col("parts"),
            max_rows=len(shard_ids) * n_shards // 8 + 1,
        )
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("fingerprint", "shard"), "parts"))
        .repartition("shard", "part")
        .groupBy("shard", "part", "parts")
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .mapInArrow(
            _build_trees,
            "shard bigint, part bigint, parts bigint, nodes array<bigint>, parents array<int>",
        )
    )


def _block_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of blocks. Blocks are interleaved, each taking every n-th bit."""
    n_blocks = max_distance + 2
    masks = [
        sum(1 << bit for bit in range(_BITS) if bit % n_blocks in pair)
        for pair in combinations(range(n_blocks), 2)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprint(shingle_words: int, text: str) -> int:
    bit_counts = np.zeros(_BITS, np.int32)
    n_shingles = 0
    for shingles in _shingle_blocks(text.encode(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(bit_counts > n_shingles // 2).view(np.int64)[0])


def _shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles block by block. Trailing words carry over so shingles can span block boundaries."""
    words, too_short = [], True
    for block in split_text_blocks(text, _WHITE_SPACE):
        words += block.lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(shingle_words))),
            )
            words, too_short = words[len(words) - shingle_words + 1 :], False
    if words and too_short:
        yield [b" ".join(words)]


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for trees in _slice_tree_batches(batches):
        nodes, offsets = _flatten_with_offsets(trees["nodes"])
        parents = build_forest(nodes.view(np.uint64), offsets)
        yield trees.append_column("parents", pa.ListArray.from_arrays(offsets, parents))


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for trees in _slice_tree_batches(batches):
        (nodes, offsets), (parents, _), (probes, probe_offsets) = map(
            _flatten_with_offsets, trees.columns
        )
        tree_idx = np.repeat(np.arange(len(trees)), np.diff(probe_offsets))
        fingerprints, inverse = np.unique(
            np.concatenate((nodes, probes)), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        matches = search_forest(
            nodes.view(np.uint64),
            parents,
            offsets,
            probes.view(np.uint64),
            tree_idx,
            radius,
        )
        for probe_idx, node_idx in matches:
            _union_edges(roots, inverse[node_idx], inverse[len(nodes) + probe_idx])
        linked_idx = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            [fingerprints[linked_idx], fingerprints[roots[linked_idx]]],
            names=["a", "b"],
        )


def _union_edges(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. A parent's index never exceeds its child's."""
    while len(src):
        src = _find_roots(parents, src)
        dst = _find_roots(parents, dst)
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _slice_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(
                batch["nodes"].value_lengths().to_numpy(), _FINGERPRINTS_PER_BATCH
            )
        )


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )
