"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Each tile is processed by filtering and then verifying. The filter reads only set sizes and bitmaps, whose bit counts
give an upper bound on each overlap. Verification fetches and intersects the sorted shingle arrays of the remaining
candidates. Text is never shuffled to tiles. Tiling whole size bands would be quadratic, so a lossless blocking step
runs first:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node gets blocking keys, at least one of which it shares with any similar node
   (``shingle_sets.compute_blocking_keys``). Most nodes share none.
3. The smallest node with a key is that key's leader. Nodes whose keys have the same leader form a neighbourhood.
4. A node's first neighbourhood is its home. Two nodes with the same home are compared only in that neighbourhood.
5. Neighbourhoods are split into blocks of bounded size, and each tile covers one or two blocks.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes; there is no other approximation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, compress, groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from vacancylens.distributed.components import connected_components
from vacancylens.distributed.joins import (
    has_hot_key,
    join_sized_lookup,
    get_shuffle_partitions,
)
from vacancylens.distributed.workers import map_batches, to_record_batch
from vacancylens.llm.documents import document_key, sanitized_text
from vacancylens.llm.shingle_sets import (
    SimilarityConfig,
    SignatureBlock,
    compute_blocking_keys,
)
from vacancylens.llm.text_functions import add_text_columns, iter_text_chunks
from vacancylens.session import session_settings
from vacancylens.sources.scratch import staged

# Block size in shingles. Each set counts as at least MIN_NODE_WEIGHT, which also bounds the number of sets per block.
SHINGLES_PER_BLOCK = 2**19
MIN_NODE_WEIGHT = 512
MIN_BLOCK_SIZE = 2**15
DOC_FREQUENCY_SLOTS = 2**22

_MAX_BANDS = 64
_SETS_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "keys_by_band": pa.list_(
            pa.struct({"band": pa.int8(), "keys": pa.list_(pa.int64())})
        ),
    }
)
_ARRAYS_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "bitmap": pa.binary(), "shingles": pa.binary()}
)
_TILE_ASSIGNMENTS_SCHEMA = pa.schema(
    {"tile": pa.string()} | dict.fromkeys(["node", "group", "side", "half"], pa.int64())
)
_SLOT_COUNTS_SCHEMA = pa.schema({"slot": pa.int64(), "count": pa.int64()})
_EDGES_SCHEMA = pa.schema(
    {"source": pa.int64(), "target": pa.int64(), "similarity": pa.float64()}
)


def group_similar(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster similar documents and return ``(doc_id, n_shingles, component_id, document_key, first_key)`` per row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and ``first_key`` is that
    document's ``document_key``. The similarity threshold is inclusive. Null or blank text has no shingles and never
    matches. Rows with a null or duplicate id are matched on their own text; a component's id is null only if all its
    ids are null. Empty input returns an empty result, and other columns are ignored.
    """
    join = _Join.prepare(documents, similarity, block_shingles)
    grouped = _joined(join.sets, join.components(), ["node"], "left").withColumns(
        {
            "alone": coalesce("component", "copy_of").isNull(),
            "component": coalesce("component", "node"),
        }
    )
    min_key = F.min(struct(col("document_key.doc_id").isNull(), "document_key"))[
        "document_key"
    ]
    representatives = _stage_and_release_shuffle(
        grouped.filter(~col("alone")).groupBy("component").agg(min_key.alias("first"))
    )
    first_key = coalesce("first", "document_key")
    return _joined(grouped, representatives, ["component"], "left").select(
        "document_key.doc_id",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        "document_key",
        first_key.alias("first_key"),
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all ``(source, target, similarity)`` edges between distinct sets, and each row's ``(doc_id, node)``.

    ``source`` and ``target`` are nodes, so exact duplicates are not expanded into pairs. Edge cases are handled as in
    ``group_similar``, which is much cheaper for large clusters of near duplicates.
    """
    join = _Join.prepare(documents, similarity, block_shingles)
    members = join.members.withColumns({"group": col("node"), "settled": lit(False)})
    edges = join.links(join.all_tiles(members), connecting_only=False)
    return edges.distinct(), join.sets.select("document_key.doc_id", "node")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_similar`` cluster, unchanged. Duplicates of it count once."""
    key_counts = (
        group_similar(documents, similarity)
        .groupBy(
            "document_key", (col("document_key") == col("first_key")).alias("is_first")
        )
        .count()
    )
    duplicate_keys = _stage_and_release_shuffle(
        key_counts.filter(~col("is_first") | (col("count") > 1))
    )
    keyed = documents.select(document_key(), struct("*").alias("document"))
    deduplicated = _joined(keyed, duplicate_keys, ["document_key"], "left_anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    if not repeated_first_keys.isEmpty():
        deduplicated = deduplicated.union(
            _joined(
                keyed, repeated_first_keys, ["document_key"], "left_semi"
            ).dropDuplicates(["document_key"])
        )
    return deduplicated.select("document.*")


@dataclass(frozen=True)
class _Join:
    """Intermediate tables and block sizes for the similarity join.

    ``sets`` has one row per document, ``members`` one per node and neighbourhood, and ``arrays`` one per member node.

    ``small_block`` is the size of blocks that are paired with only a few others. It is capped at one partition's share
    of all members, so that a large cluster is spread across all tasks.
    """

    similarity: SimilarityConfig
    block_shingles: int
    small_block: int
    sets: DataFrame
    members: DataFrame
    arrays: DataFrame

    @classmethod
    def prepare(
        cls, documents: DataFrame, similarity: SimilarityConfig, block_shingles: int
    ) -> "_Join":
        def serialize_shingles(chunk: list[str]) -> Iterator[tuple]:
            for shingles in map(similarity.shingles, chunk):
                yield len(shingles), similarity.signature(
                    shingles
                ).tobytes(), shingles.tobytes()

        texts = documents.select(document_key(), sanitized_text())
        sets = _build_shingle_sets(texts, similarity)
        nodes = sets.filter(col("node") == col("row_no"))
        memberships = _stage_and_release_shuffle(
            _build_neighbourhoods(nodes).join(
                nodes.select("node", "document_key"), "node"
            )
        )
        member_texts = _joined(
            texts,
            memberships.filter(_is_home_node()).select("node", "document_key"),
            ["document_key"],
        )
        arrays = _stage_and_release_shuffle(
            add_text_columns(
                member_texts.select("node", "text").distinct(),
                serialize_shingles,
                _ARRAYS_SCHEMA,
            ).drop("text")
        )
        members = _stage_and_release_shuffle(
            memberships.drop("document_key").join(arrays.drop("shingles"), "node")
        )
        weight_per_partition = (
            members.agg(F.sum(_node_weight(_is_home_node()))).first()[0] or 0
        ) // get_shuffle_partitions(members)
        small_block = min(max(weight_per_partition, MIN_BLOCK_SIZE), block_shingles)
        return cls(
            similarity,
            block_shingles,
            small_block,
            sets.drop("keys_by_band"),
            members,
            arrays,
        )

    def components(self) -> DataFrame:
        """Return ``(node, component)`` for every node that has an edge.

        A neighbourhood with many blocks is usually dominated by one large cluster of near duplicates. A linear first
        pass connects that cluster, so the second pass can skip tiles that lie entirely within it.
        """
        block_counts = self.members.groupBy("neighbourhood").agg(
            _block_count(lit(True), self.small_block).alias("n_blocks"),
            _block_count(_is_home_node(), self.small_block).alias("n_home_blocks"),
        )
        large_neighbourhoods = _stage_and_release_shuffle(
            block_counts.filter(col("n_blocks") > 2)
        )
        members = _joined(self.members, large_neighbourhoods, ["neighbourhood"], "left")
        components = connected_components(
            self.links(_assign_ring_tiles(members), connecting_only=True)
        )
        if large_neighbourhoods.isEmpty():
            return components
        grouped = _joined(
            members.dropna(subset="n_blocks"), components, ["node"], "left"
        )
        grouped = _stage_and_release_shuffle(
            grouped.select(
                *self.members.columns, coalesce("component", "node").alias("group")
            )
        )
        new_edges = _stage_and_release_shuffle(
            self.links(
                self.all_tiles(_mark_largest_group(grouped)), connecting_only=True
            )
        )
        if new_edges.isEmpty():
            return components
        return connected_components(
            new_edges.select("source", "target").union(components)
        )

    def all_tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to a tile for each block pair in their neighbourhood, except pairs of ``settled`` blocks."""
        is_settled = col("settled")
        n_open = col("n_open")
        n_settled = col("n_settled")
        # This size yields roughly as many block pairs as there are partitions.
        balanced_size = F.sum(_node_weight(~is_settled)) / math.sqrt(
            get_shuffle_partitions(members)
        )
        block_size = least(
            greatest(balanced_size, lit(self.small_block)), lit(self.block_shingles)
        )
        block_counts = members.groupBy("neighbourhood").agg(
            _block_count(~is_settled, block_size).alias("n_open"),
            _block_count(is_settled, block_size).alias("n_settled"),
        )
        blocks = _joined(
            members,
            _stage_and_release_shuffle(block_counts.filter(n_open > 0)),
            ["neighbourhood"],
        ).withColumn(
            "block",
            when(is_settled, n_open + _block_index(n_settled)).otherwise(
                _block_index(n_open)
            ),
        )
        partner_blocks = sequence(
            lit(0), when(is_settled, n_open).otherwise(n_open + n_settled) - 1
        )
        half = when(col("block") == col("partner"), col("node")).otherwise(col("block"))
        tile = _tile_key(least("block", "partner"), greatest("block", "partner"))
        return blocks.withColumn("partner", explode(partner_blocks)).withColumns(
            {"tile": tile, "half": half}
        )

    def links(self, tiles: DataFrame, connecting_only: bool) -> DataFrame:
        """Return all edges within the tiles or, if ``connecting_only``, one from each group to the smallest it reaches.

        Two members of a tile are compared only if their ``half``, ``side`` and ``group`` all differ.
        """

        def filter_candidates(
            tile: SignatureBlock, members: SimpleNamespace
        ) -> Iterable[tuple]:
            return compress(
                zip(
                    *(getattr(members, name) for name in _TILE_ASSIGNMENTS_SCHEMA.names)
                ),
                tile.contenders(members.group),
            )

        def verify_candidates(
            tile: SignatureBlock, members: SimpleNamespace
        ) -> Iterable[tuple]:
            sets = [np.frombuffer(buffer, np.uint64) for buffer in members.shingles]
            nodes, groups = members.node, members.group
            if connecting_only:
                return {
                    (old, new, None)
                    for old, new in zip(groups, tile.merge_groups(sets, groups))
                    if old != new
                }
            return (
                (*sorted((nodes[i], nodes[j])), score)
                for i, j, score in tile.links(sets)
            )

        signatures = tiles.select(
            *_TILE_ASSIGNMENTS_SCHEMA.names, "n_shingles", "bitmap"
        )
        candidates = _stage_and_release_shuffle(
            _map_tiles(
                signatures, self.similarity, filter_candidates, _TILE_ASSIGNMENTS_SCHEMA
            )
        )
        return _map_tiles(
            _joined(self.arrays, candidates, ["node"]),
            self.similarity,
            verify_candidates,
            _EDGES_SCHEMA,
        )


def _map_tiles(
    df: DataFrame,
    similarity: SimilarityConfig,
    func: Callable[[SignatureBlock, SimpleNamespace], Iterable],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each tile's signatures and member columns, sorted by set size, and return its output rows."""

    def process_tile(members: Iterator[dict]) -> Iterable[tuple]:
        members = list(members)
        columns = SimpleNamespace(
            **{name: [member[name] for member in members] for name in members[0]}
        )
        bitmaps = [np.frombuffer(buffer, np.uint64) for buffer in columns.bitmap]
        return func(
            SignatureBlock(
                columns.n_shingles, bitmaps, [columns.half, columns.side], similarity
            ),
            columns,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = chain.from_iterable(
            process_tile(tile)
            for _, tile in groupby(members, lambda member: member["tile"])
        )
        return (to_record_batch(chunk, schema) for chunk in batched(results, 100_000))

    return map_batches(
        df.repartition("tile").sortWithinPartitions("tile", "n_shingles", "node"),
        process_partition,
        schema,
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's set size, blocking keys and ``node``, the smallest ``row_no`` with an identical set.

    ``copy_of`` equals ``node`` when several rows share the set, and is null otherwise.
    """
    doc_frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_doc_frequencies(texts, similarity)
    )

    def summarize_shingles(chunk: list[str]) -> Iterator[tuple]:
        for shingles in map(similarity.shingles, chunk):
            fingerprint = xxh3_128_digest(shingles) if len(shingles) else None
            yield len(shingles), fingerprint, compute_blocking_keys(
                shingles, similarity, doc_frequencies.value
            )

    summaries = add_text_columns(texts, summarize_shingles, _SETS_SCHEMA).drop("text")
    sets = _stage_and_release_shuffle(
        summaries.withColumn("row_no", monotonically_increasing_id())
    )
    canonical_row_no = when(count("*") > 1, F.min("row_no")).alias("copy_of")
    duplicates = _stage_and_release_shuffle(
        sets.groupBy("fingerprint").agg(canonical_row_no).dropna()
    )
    return _joined(sets, duplicates, ["fingerprint"], "left").withColumn(
        "node", coalesce("copy_of", "row_no")
    )


def _estimate_doc_frequencies(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Estimate log2 document frequencies in a fixed-size table indexed by shingle hash.

    The table keeps boilerplate out of the blocking keys. Only shingles that repeat within a chunk of documents are
    counted, so the long tail of rare shingles is not shuffled and does not saturate the table.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (batch["text"].to_pylist() for batch in iter_text_chunks(batches)):
            shingles, counts = np.unique(
                np.concatenate([*map(similarity.shingles, set(chunk))]),
                return_counts=True,
            )
            yield pa.record_batch(
                [shingles[counts > 1] % DOC_FREQUENCY_SLOTS, counts[counts > 1]],
                _SLOT_COUNTS_SCHEMA,
            )

    counts = map_batches(
        texts.select("text"), count_repeated_shingles, _SLOT_COUNTS_SCHEMA
    ).groupBy(col("slot").cast("int").alias("slot"))
    log_counts = counts.agg(
        floor(log2(F.sum("count"))).cast("byte").alias("level")
    ).toArrow()
    table = np.zeros(DOC_FREQUENCY_SLOTS, np.uint8)
    table[log_counts["slot"].to_numpy()] = log_counts["level"].to_numpy()
    return table


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return ``(neighbourhood, node, side)`` for nodes that share a blocking key with another node.

    In a node's home neighbourhood, ``side`` is a negative value unique to the node. Elsewhere it is the id of its home.
    """
    keys = nodes.select("node", inline("keys_by_band")).select(
        "node", "band", explode("keys").alias("key")
    )
    is_hot = has_hot_key(keys, ["key"])
    key_window = Window.partitionBy("key")
    regular_keys = keys.filter(~is_hot).withColumns(
        {
            "leader": F.min("node").over(key_window),
            "holders": count("*").over(key_window),
        }
    )
    hot_keys = keys.filter(is_hot)
    hot_keys = hot_keys.join(
        broadcast(hot_keys.groupBy("key").agg(F.min("node").alias("leader"))), "key"
    )
    shared_keys = (
        regular_keys.filter(col("holders") > 1).drop("holders").unionByName(hot_keys)
    )
    memberships = shared_keys.select(
        (col("leader") * _MAX_BANDS + col("band")).alias("neighbourhood"), "node"
    ).distinct()
    home = F.min("neighbourhood").over(Window.partitionBy("node"))
    return memberships.withColumn(
        "side", when(col("neighbourhood") == home, -1 - col("node")).otherwise(home)
    )


def _assign_ring_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of home nodes with the next in a ring. A neighbourhood with null ``n_blocks`` is a single tile.

    One block's worth of non-home nodes is included, which is enough to connect a cluster that spans several homes.
    """
    ring_size = greatest("n_home_blocks", lit(1))
    block = _block_index(ring_size)
    return (
        members.filter(
            _is_home_node() | (_block_index(coalesce("n_blocks", lit(1))) == 0)
        )
        .withColumn(
            "tile_no", explode(array_distinct(array(block, (block + 1) % ring_size)))
        )
        .withColumns(
            {
                "tile": _tile_key(col("tile_no")),
                "group": col("node"),
                "half": col("node"),
            }
        )
    )


def _mark_largest_group(members: DataFrame) -> DataFrame:
    """Flag each neighbourhood's largest group or side as ``settled``, since its members need no pairwise comparison."""
    classes = array(
        *(
            struct(lit(name).alias("kind"), col(name).alias("value"))
            for name in ("group", "side")
        )
    )
    class_sizes = (
        members.select("neighbourhood", explode(classes).alias("class"))
        .groupBy("neighbourhood", "class")
        .count()
    )
    largest_classes = _stage_and_release_shuffle(
        class_sizes.groupBy("neighbourhood").agg(
            F.max(struct("count", "class"))["class"].alias("largest")
        )
    )
    is_settled = array_contains(classes, col("largest"))
    return _joined(members, largest_classes, ["neighbourhood"]).withColumn(
        "settled", is_settled
    )


def _is_home_node() -> Column:
    return col("side") < 0


def _node_weight(condition: Column) -> Column:
    return when(condition, greatest("n_shingles", lit(MIN_NODE_WEIGHT))).otherwise(0)


def _block_count(condition: Column, block_size: Column | int) -> Column:
    return least(ceil(F.sum(_node_weight(condition)) / block_size), count_if(condition))


def _block_index(n_blocks: Column) -> Column:
    return pmod(xxhash64("neighbourhood", "node"), n_blocks)


def _tile_key(*indices: Column) -> Column:
    return concat_ws("/", "neighbourhood", *indices)


def _joined(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    return join_sized_lookup(df, lookup, join_keys, lookup.count(), how)


def _stage_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Stage the DataFrame and delete its shuffle files immediately instead of waiting for garbage collection."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return staged(df)
