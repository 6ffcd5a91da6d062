"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, xxhash64
from xxhash import xxh64_digest

from ordermill.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_text_batches,
)
from ordermill.llm.corpus import row_key, text_or_empty
from ordermill.llm.vantage_tree import (
    HALF_MASKS,
    Router,
    find_close_pairs,
    build_router,
    route_points,
)
from ordermill.operators.graph import connected_components
from ordermill.operators.joins import skew_safe_join
from ordermill.operators.ordering import first_per_key
from ordermill.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
# Routing trees are built from a sample. Sampling affects shard balance but never the result.
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE = 4_000_000
# Limit on probe (non-resident) points per search block, as a multiple of the shard size.
_PROBE_SIZE_FACTOR = 2
_BATCHES_PER_TRAVERSAL = 10
_PAIR_BATCH_SIZE = 1_000_000
_ROUTED_SCHEMA = (
    "shard long, block long, half long, fingerprint long, is_resident boolean"
)

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 250_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and ``is_first``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. Each
    connected component is identified by its smallest ``doc_id``, and ``is_first`` marks that
    document. Fingerprints are deduplicated before the search, and each shard emits only a spanning
    forest of its edges, so the cost of a duplicate group is linear in its size.

    The fingerprint is a long in which a bit is set if it is set in more than half of the XXH64
    hashes of the text's shingles, after ASCII lowercasing. A text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text has fingerprint 0 and is matched like any
    other. Duplicate input rows each produce an output row. Null ids sort last, so a component id is
    null only if all of its ids are. Empty input gives empty output. Other columns are ignored.
    """
    keyed = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, fingerprint long"
    fingerprints = materialize(
        map_batches(keyed, partial(_compute_fingerprints, shingle_words), schema)
    )

    sort_key = struct(isnull("key.doc_id").alias("is_null"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = _search_shards(
        distinct_fingerprints, max_distance, shard_size, _build_spanning_forest
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    canonical_keys = labelled.groupBy("component").agg(
        F.min("first")["key"].alias("first")
    )
    canonical_by_fingerprint = skew_safe_join(
        labelled.drop("first"), canonical_keys, "component"
    ).drop("component")
    return skew_safe_join(
        fingerprints, canonical_by_fingerprint, "fingerprint"
    ).selectExpr(
        "key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "key",
        "key = first AS is_first",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    # Cast the key to string so both sides have the same type and the join reuses the window's shuffle.
    canonical_keys = (
        groups.filter("is_first").select(col("key").cast("string")).distinct()
    )
    keyed = documents.select(
        row_key().cast("string").alias("key"), struct("*").alias("document")
    )
    # Break ties on id and text with a hash of the other columns, so reruns are deterministic.
    tiebreaker = xxhash64(to_json(col("document").dropFields("text")))
    deduplicated = first_per_key(keyed, ["key"], [tiebreaker])
    return deduplicated.join(canonical_keys, "key", "left_semi").select("document.*")


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 250_000
) -> DataFrame:
    """Return unique ``left``, ``right`` pairs of distinct fingerprints within ``max_distance``."""
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    return _search_shards(
        distinct_fingerprints, max_distance, shard_size, lambda _, pairs: pairs
    )


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for chunk in split_text_batches(batches):
        fingerprints = [
            _compute_simhash(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        yield pa.record_batch({"key": chunk["key"], "fingerprint": fingerprints})


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(_HASH_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def _search_shards(
    distinct_fingerprints: DataFrame,
    radius: int,
    shard_size: int,
    reduce_pairs: Callable[[int, _Pairs], _Pairs],
) -> DataFrame:
    """Route fingerprints to shards and apply ``reduce_pairs`` to the pairs found in each block.

    The input must already be deduplicated and materialized.
    """
    points = distinct_fingerprints.select(
        "fingerprint", xxhash64("fingerprint").alias("lot")
    )
    plan = distinct_fingerprints.sparkSession.sparkContext.broadcast(
        _plan_shards(points, radius, shard_size)
    )

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("fingerprint")
        fingerprints = table["fingerprint"].to_numpy()
        is_resident = table["is_resident"].to_numpy()
        pairs = find_close_pairs(
            _fingerprints_as_uint64(table),
            is_resident,
            table["half"][0].as_py(),
            radius,
        )
        if table["block"][0].as_py():
            # Resident points are replicated to every block, so only block 0 emits pairs among them.
            pairs = (
                (left[~is_resident[left]], right[~is_resident[left]])
                for left, right in pairs
            )
        for left, right in reduce_pairs(len(table), pairs):
            yield pa.record_batch(
                {"left": fingerprints[left], "right": fingerprints[right]}
            )

    routed = map_batches(points, partial(_route_to_shards, plan), _ROUTED_SCHEMA)
    return routed.groupBy("shard", "block").applyInArrow(
        search_block, "left long, right long"
    )


def _plan_shards(
    points: DataFrame, radius: int, shard_size: int
) -> tuple[list[Router], np.ndarray]:
    """Return a routing tree per fingerprint half and the number of probe blocks per shard."""
    num_points = max(points.count(), 1)
    num_shards = max(
        -(-num_points // shard_size),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    sample_interval = -(-num_points // min(num_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE))
    sample = np.sort(
        _fingerprints_as_uint64(
            points.filter(col("lot") % sample_interval == 0).toArrow()
        )
    )
    shard_counter = count()
    routers = [
        build_router(sample, half, radius, len(sample) // num_shards, shard_counter)
        for half in range(len(HALF_MASKS))
    ]
    block_counts = np.ones(next(shard_counter), np.int64)
    for router in routers:
        for shard, _, is_resident in route_points(router, sample):
            block_counts[shard] += (
                (~is_resident).sum()
                * sample_interval
                // (_PROBE_SIZE_FACTOR * shard_size)
            )
    return routers, block_counts


def _fingerprints_as_uint64(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _route_to_shards(plan: Broadcast, batches: Batches) -> Batches:
    """Replicate resident points to all blocks of their shard and hash each probe to one block."""
    routers, block_counts = plan.value
    # Traversing a large tree has a high fixed cost, so amortize it over several batches.
    while buffered := list(islice(filter(len, batches), _BATCHES_PER_TRAVERSAL)):
        batch = pa.concat_batches(buffered)
        hashes = batch["lot"].to_numpy()
        for half, router in enumerate(routers):
            shards, point_indices, is_resident = zip(
                *route_points(router, _fingerprints_as_uint64(batch)), strict=True
            )
            shards = np.repeat(shards, [len(indices) for indices in point_indices])
            point_indices, is_resident = np.concatenate(point_indices), np.concatenate(
                is_resident
            )
            first_block = np.where(
                is_resident, 0, hashes[point_indices] % block_counts[shards]
            )
            offsets = lengths_to_offsets(np.where(is_resident, block_counts[shards], 1))
            source_rows = offsets_to_row_indices(offsets)
            yield pa.record_batch(
                {
                    "shard": shards[source_rows],
                    "block": first_block[source_rows]
                    + np.arange(len(source_rows))
                    - offsets[source_rows],
                    "half": np.full(len(source_rows), half),
                    "fingerprint": batch["fingerprint"].take(
                        point_indices[source_rows]
                    ),
                    "is_resident": is_resident[source_rows],
                }
            )


def _build_spanning_forest(size: int, pairs: _Pairs) -> _Pairs:
    """Reduce ``pairs`` to at most one edge per point, preserving the connected components."""
    roots = np.arange(size)
    buffer = []
    buffered_pairs = 0
    for batch in pairs:
        buffer.append(batch)
        buffered_pairs += len(batch[0])
        if buffered_pairs >= _PAIR_BATCH_SIZE:
            roots = _union_components(roots, np.hstack(buffer))
            buffer = []
            buffered_pairs = 0
    if buffer:
        roots = _union_components(roots, np.hstack(buffer))
    non_roots = np.flatnonzero(roots != np.arange(size))
    yield non_roots, roots[non_roots]


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find, merging into the smaller root until each edge's endpoints share a root."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
