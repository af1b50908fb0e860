"""Cluster near duplicates using BagMinHash signatures, LSH banding and exact weighted Jaccard verification.

Documents whose signatures match in a band share a bucket. Candidate pairs are never enumerated. Instead, documents
are verified in tiles of bounded size, each of which returns only a spanning forest of its similar pairs:

1. Each document is compared with the bucket leader it shares the most bands with, and with that leader's other
   followers. This shuffles each text once and resolves nearly every duplicate group, however large, in linear work.
2. In buckets that still contain several clusters, the clusters are compared with each other so that no edge is
   missed. The largest is not compared with itself, and a document is pruned if too few of its signature values
   occur in other clusters, which eliminates buckets caused by shared boilerplate.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    sort_array,
    substring,
    xxhash64,
)

from tillmark.frames import repartition_if_skewed
from tillmark.llm.arrays import (
    MIB,
    to_binary_array,
    split_batches,
    run_start_mask,
    numbers,
    rebatch_by_key,
)
from tillmark.llm.bag_minhash import Bags, compute_signatures, cluster_by_similarity
from tillmark.llm.components import Components
from tillmark.llm.documents import (
    select_one_row_per_key,
    materialize_in_small_batches,
    select_unicode_texts,
    anti_join_keys,
)
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.sources.storage import materialize

_VALUE_BYTES = 4
_TEXTS_PER_BLOCK = 512


def _join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    materialized, size = materialize_lookup(lookup)
    return lookup_join(df, materialized, key, "inner", size)


def _explode_signature_bands(
    signatures: DataFrame, band_size: int, output_col: str
) -> DataFrame:
    """Explode `signature` into one row per band of `band_size` values, hashing each band with its offset."""
    band_bytes = band_size * _VALUE_BYTES
    exploded = signatures.withColumn(
        "start", explode(sequence(lit(1), length("signature"), lit(band_bytes)))
    )
    band_hash = xxhash64("start", substring("signature", "start", band_bytes))
    return exploded.withColumn(output_col, band_hash).drop("signature", "start")


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group each document with the leader it shares the most bands with. `side` is 1 for the leader, otherwise 0."""
    band_counts = (
        members.where("doc_id != leader")
        .repartition("doc_id")
        .groupBy("doc_id", "load", "leader")
        .count()
    )
    followers = band_counts.groupBy("doc_id", "load").agg(
        expr("min_by(leader, (-count, leader)) AS bucket")
    )
    leaders = (
        members.where("doc_id = leader")
        .selectExpr("doc_id", "load", "leader AS bucket")
        .distinct()
    )
    return followers.union(leaders).withColumn("side", expr("bigint(doc_id = bucket)"))


def _compute_bucket_loads(groups: DataFrame) -> DataFrame:
    """Return the `heaviest` side, its load (`heavy`) and the remaining load (`light`) per bucket with several sides."""
    loads = groups.groupBy("bucket", "side").agg(F.sum("load").alias("load"))
    agg_exprs = (
        "max_by(side, (load, side)) AS heaviest",
        "max(load) AS heavy",
        "sum(load) - max(load) AS light",
    )
    return loads.groupBy("bucket").agg(*map(expr, agg_exprs)).where("light > 0")


def _assign_tiles(groups: DataFrame, max_block_load: int) -> DataFrame:
    """Return (`tile`, `doc_id`) rows such that any two documents on different sides of a bucket share a tile.

    The heaviest side and the rest are each split into blocks, and a tile is a pair of blocks that are not both heavy.
    Block load is capped at `max_block_load`, and shrinks to as little as a quarter of it to spread a skewed bucket
    across all tasks. Buckets with the same documents produce the same tile, which is verified only once.
    """
    groups = materialize(groups)
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_load_sql = f"least(greatest(sqrt(light * (light / 2 + heavy) / {2 * n_partitions}), {max_block_load / 4}), {max_block_load})"
    block_counts = _compute_bucket_loads(groups).withColumns(
        {side: expr(f"ceil({side} / {block_load_sql})") for side in ("light", "heavy")}
    )
    assignments = _join_lookup(groups, block_counts, "bucket").selectExpr(
        "bucket",
        "doc_id",
        "if(side = heaviest, light + pmod(xxhash64(doc_id), heavy), pmod(xxhash64(doc_id), light)) AS block",
        "explode(sequence(0, if(side = heaviest, light, light + heavy) - 1)) AS other",
    )
    block_pairs = assignments.where("block != other").groupBy(
        "bucket", least("block", "other"), greatest("block", "other")
    )
    tiles = (
        block_pairs.agg(sort_array(collect_set("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    return tiles.withColumn("tile", xxhash64("ids")).select(
        "tile", explode("ids").alias("doc_id")
    )


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingles of `shingle_words` words have a weighted Jaccard similarity >= `threshold`.

    Every link is verified. A pair with similarity s shares no band with probability `(1 - s**band_size)**bands`: with
    the defaults, 3 in a million at 0.8, and lower above that. `block_shingles` affects tile size, not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_shingles: int = 2**17

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `class_id` (the smallest id in its cluster) and `kept` (whether the two match).

        Case and whitespace are ignored. Texts that are null or have no words form one cluster, and a text shorter
        than one shingle only matches texts with the same words. Rows sharing an id, including duplicate rows, are
        in the same cluster. Rows with a null id are never compared: they get a null `class_id` and are kept. Other
        columns are ignored, and empty input returns an empty result.
        """
        texts = select_unicode_texts(docs)
        clustered = self._components(texts.where("doc_id IS NOT NULL")).with_root(
            texts, "doc_id", "class_id"
        )
        return clustered.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping the row with the smallest id in each cluster and all its columns."""
        doc_id = col("doc_id").cast("bigint")
        id_counts = self.classes(docs).dropna().groupBy("doc_id", "kept").count()
        duplicate_ids = materialize(id_counts.where("count > 1 OR NOT kept"))
        deduplicated = select_one_row_per_key(
            docs, doc_id, duplicate_ids.where("kept").select("doc_id")
        )
        return anti_join_keys(docs, doc_id, duplicate_ids.select("doc_id")).union(
            deduplicated
        )

    def _components(self, texts: DataFrame) -> Components:
        # Deduplicate first: blocks are assigned by id, so all copies of a row would land in the same tile.
        if not texts.groupBy("doc_id").count().where("count > 1").isEmpty():
            texts = materialize(texts.distinct())
        signatures = materialize_in_small_batches(self._sign(texts))
        banded = _explode_signature_bands(signatures, self.band_size, "bucket")
        buckets = banded.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
        )
        members = materialize(
            _join_lookup(banded, buckets.where("leader < last").drop("last"), "bucket")
        )
        components = Components().linked(
            self._verify(
                texts, _assign_tiles(_group_by_leader(members), self.block_shingles)
            )
        )
        return components.linked(
            self._verify(
                texts,
                _assign_tiles(
                    self._unsettled(members, signatures, components),
                    self.block_shingles,
                ),
            )
        )

    def _sign(self, texts: DataFrame) -> DataFrame:
        """Compute each text's `signature` and `load`: its shingle count, with a minimum to bound the texts per tile."""
        signature_size = self.bands * self.band_size
        min_load = self.block_shingles // _TEXTS_PER_BLOCK
        shingle_words = self.shingle_words

        def minhash_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, MIB // 4):
                bags = Bags.of(batch["text"], shingle_words)
                signatures = to_binary_array(
                    compute_signatures(bags, signature_size).ravel(),
                    np.arange(len(batch) + 1) * signature_size * _VALUE_BYTES,
                )
                loads = bags.sizes().clip(min_load)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "load": loads, "signature": signatures}
                )

        return repartition_if_skewed(texts).mapInArrow(
            minhash_partition, "doc_id bigint, load bigint, signature binary"
        )

    def _unsettled(
        self, members: DataFrame, signatures: DataFrame, components: Components
    ) -> DataFrame:
        """Group the members that could still match another cluster in a bucket, with their cluster id as `side`."""

        def filter_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
            keys = (
                df.groupBy(key)
                .agg(expr("min(side) < max(side) AS mixed"))
                .where("mixed")
            )
            return _join_lookup(df, keys.select(key), key)

        candidates = filter_multi_cluster_keys(
            components.with_root(members.drop("leader"), "doc_id", "side"), "bucket"
        )
        signature_values = _explode_signature_bands(
            _join_lookup(
                signatures, candidates.select("doc_id", "side").distinct(), "doc_id"
            ),
            1,
            "value",
        )
        # A similar pair is less likely to fall below this cutoff than to be missed by LSH banding.
        signature_size = self.bands * self.band_size
        match_prob = self.threshold
        min_matches = signature_size * match_prob - 5.5 * math.sqrt(
            signature_size * match_prob * (1 - match_prob)
        )
        eligible_ids = (
            filter_multi_cluster_keys(signature_values, "value")
            .groupBy("doc_id")
            .count()
            .where(col("count") >= min_matches)
        )
        candidates = materialize(candidates.join(eligible_ids, "doc_id", "semi"))
        # A large cluster dominates a bucket in every band. Merge those buckets so its texts are shuffled only once.
        merged = _join_lookup(
            candidates,
            _compute_bucket_loads(candidates).select("bucket", "heaviest"),
            "bucket",
        )
        return merged.selectExpr(
            "heaviest AS bucket", "doc_id", "load", "side"
        ).distinct()

    def _verify(self, texts: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return materialized edges that connect the similar documents within each tile."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile", 64):
                tile_ids, doc_ids = numbers(batch, "tile", "doc_id")
                bags, boundaries = Bags.of(batch["text"], shingle_words), [
                    *np.flatnonzero(run_start_mask(tile_ids)),
                    len(batch),
                ]
                root_indices = [
                    start + cluster_by_similarity(bags.slice(start, end), threshold)
                    for start, end in zip(boundaries, boundaries[1:])
                ]
                root_ids = doc_ids[np.concatenate(root_indices)]
                yield pa.record_batch({"low": root_ids, "high": doc_ids}).filter(
                    root_ids != doc_ids
                )

        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tiled = _join_lookup(texts, tiles, "doc_id").repartition(n_partitions, "tile")
        edges = tiled.sortWithinPartitions("tile", "doc_id").mapInArrow(
            verify_partition, "low bigint, high bigint"
        )
        return materialize_in_small_batches(edges)
