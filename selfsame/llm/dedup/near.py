"""Near-duplicate clustering using locality-sensitive hashing (LSH) on banded DartMinHash signatures.

Documents whose signatures match in a band share a *bucket*. Two documents in a bucket are connected by an *edge* if
their exact similarity meets the threshold, and the clusters are the connected components. Every match within a bucket
is accounted for without materialising all of its pairs:

1. Documents with identical shingles are collapsed into one representative.
2. Each member is compared with its bucket's centre. This connects most groups of duplicates in linear time.
3. If a bucket still spans several components, members outside the largest one are compared with all other members,
   in bounded-size tiles that each return a spanning forest. Oversized buckets are first pruned of members with too
   many unique shingles to match any other, such as different pages that share a template.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from selfsame.llm.batches import compress_texts, decompress_text, map_rows
from selfsame.llm.corpus import (
    split_by_bloom_filter,
    stored,
    stores_result,
    prepare_texts,
)
from selfsame.llm.dedup.darts import dart_signature
from selfsame.llm.dedup.shingles import (
    shingle_counts,
    shingle_occurrence_hashes,
    pairwise_jaccard,
    jaccard_similarity,
)
from selfsame.llm.hashing import digest
from selfsame.operators.graph.components import connected_components
from selfsame.operators.graph.kernels import label_components
from selfsame.operators.graph.passes import relabel
from selfsame.operators.layout import repartition_by_keys
from selfsame.operators.relational import count_by, lookup_join

# Per-document overhead added to its shingle count when sizing blocks. This bounds the number of documents in a tile.
_DOCUMENT_LOAD = 200


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity of lower-cased word shingles, weighted by count.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands (buckets per document). With the defaults, three in a million pairs at the
            threshold share no bucket.
        band_darts: Number of signature values per band.
        block_load: Approximate shingles per block. A task holds two blocks at a time. Does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_darts: int = 5
    block_load: int = 200_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_darts, self.block_load) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    def sketch(self, doc_id: int, text: str) -> Iterator[tuple]:
        shingles, counts = shingle_counts(text, self.shingle_words)
        signature = dart_signature(shingles, counts, self.bands * self.band_darts)
        buckets = (
            signature.reshape(self.bands, self.band_darts).sum(axis=1).view(np.int64)
        )
        yield doc_id, digest(shingles.tobytes() + counts.tobytes()), int(
            counts.sum()
        ), buckets

    def uses(self, frame: bytes) -> np.ndarray:
        return shingle_occurrence_hashes(
            decompress_text(frame).decode(), self.shingle_words
        )


@stores_result
def find_near_copies(
    docs: DataFrame, likeness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and ``kept`` (true for that id).
    A text shorter than one shingle only matches texts with the same words. Null, empty and blank texts form one
    cluster. The package's conventions for ids, extra columns and empty tables apply.
    """
    corpus = prepare_texts(docs)
    schema = "doc_id bigint, bag binary, shingles bigint, buckets array<bigint>"
    sketches = stored(map_rows(corpus, likeness.sketch, schema))
    representatives = stored(
        sketches.groupBy("bag").agg(F.min("doc_id").alias("doc_id"))
    )
    members = stored(
        _bucket_members(sketches.join(representatives, "doc_id", "left_semi"))
    )
    candidates, _ = split_by_bloom_filter(corpus, members)
    frames = stored(
        compress_texts(candidates).join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )

    centre_labels = stored(
        connected_components(stored(_match_bucket_centres(members, frames, likeness)))
    )
    placed = stored(
        relabel(
            members.withColumn("component", col("doc_id")), "component", centre_labels
        )
    )
    tile_labels = connected_components(
        stored(
            _links_in_tiles(
                _prune_unmatchable_members(placed, frames, likeness), frames, likeness
            )
        )
    )

    doc_components = lookup_join(
        sketches.select("doc_id", "bag"),
        representatives.withColumnRenamed("doc_id", "component"),
        ["bag"],
    )
    clustered = stored(
        relabel(
            relabel(doc_components.drop("bag"), "component", centre_labels),
            "component",
            tile_labels,
        )
    )
    clusters = clustered.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    return (
        lookup_join(clustered, clusters, ["component"])
        .drop("component")
        .withColumn("kept", expr("doc_id = class_id"))
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. ``company`` is the total size of a document's buckets."""
    entries = sketches.select("doc_id", "shingles", explode("buckets").alias("bucket"))
    members = lookup_join(
        entries,
        count_by(entries, ["bucket"], "size").filter("size > 1"),
        ["bucket"],
        "inner",
    )
    return members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("doc_id"))
    )


def _match_bucket_centres(
    members: DataFrame, frames: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    def verify_pair(
        doc_id: int, frame: bytes, centre: int, centre_frame: bytes
    ) -> Iterator[tuple]:
        if (
            jaccard_similarity(likeness.uses(frame), likeness.uses(centre_frame))
            >= likeness.threshold
        ):
            yield doc_id, centre

    centres = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id"))["doc_id"].alias("centre")
    )
    pairs = (
        lookup_join(members, centres, ["bucket"])
        .filter("doc_id != centre")
        .select("doc_id", "centre")
        .distinct()
    )
    pairs_with_text = lookup_join(
        pairs.join(frames, "doc_id"),
        frames.toDF("centre", "centre_frame"),
        ["centre"],
        "inner",
    )
    return map_rows(
        pairs_with_text.select("doc_id", "frame", "centre", "centre_frame"),
        verify_pair,
        "src bigint, dst bigint",
    )


def _unresolved_buckets(placed: DataFrame, likeness: NearDedupConfig) -> DataFrame:
    """Return the buckets with pairs left to compare, their ``main`` component, and block counts inside and outside it.

    Two-member buckets are skipped because their only pair has already been compared. Buckets with identical members
    are deduplicated.
    """
    component_stats = (
        placed.filter("size > 2")
        .groupBy("bucket", "component")
        .agg(
            F.sum(col("shingles") + _DOCUMENT_LOAD).alias("load"),
            bit_xor(xxhash64("doc_id")).alias("roster"),
        )
    )
    plan = struct(
        "bucket",
        F.max(struct("load", "component"))["component"].alias("main"),
        ceil(F.max("load") / likeness.block_load).alias("inner_blocks"),
        ceil((F.sum("load") - F.max("load")) / likeness.block_load).alias(
            "outer_blocks"
        ),
    )
    buckets = component_stats.groupBy("bucket").agg(
        plan.alias("plan"), bit_xor("roster").alias("roster")
    )
    return (
        buckets.filter("plan.outer_blocks > 0")
        .groupBy("roster")
        .agg(F.min("plan").alias("plan"))
        .select("plan.*")
    )


def _prune_unmatchable_members(
    placed: DataFrame, frames: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Drop members of oversized buckets that cannot meet the similarity threshold with any other member.

    A ``private`` shingle occurs in no other document of any oversized bucket, so it never contributes to an
    intersection. The union also includes the other document's private shingles, which number at least ``fewest``,
    the minimum over the bucket. Together these give an upper bound on the Jaccard similarity.
    """
    oversized = stored(
        _unresolved_buckets(placed, likeness)
        .filter("outer_blocks > 1")
        .select("bucket")
    )
    if oversized.isEmpty():
        return placed

    def hash_shingles(doc_id: int, frame: bytes) -> Iterator[tuple]:
        yield doc_id, likeness.uses(frame).view(np.int64)

    candidates = lookup_join(placed, oversized, ["bucket"], "left_semi")
    private_shingles = (
        map_rows(
            frames.join(candidates, "doc_id", "left_semi"),
            hash_shingles,
            "doc_id bigint, uses array<bigint>",
        )
        .select("doc_id", explode("uses").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("documents"))
        .filter("documents = 1")
    )
    private_counts = stored(
        candidates.join(
            count_by(private_shingles, ["doc_id"], "private"), "doc_id", "left"
        ).fillna(0, ["private"])
    )
    min_counts = private_counts.groupBy("bucket").agg(F.min("private").alias("fewest"))
    upper_bound = expr("(shingles - private) / (shingles + fewest)")
    matchable = (
        lookup_join(private_counts, min_counts, ["bucket"])
        .filter(upper_bound >= likeness.threshold)
        .select(*placed.columns)
    )
    return stored(
        lookup_join(placed, oversized, ["bucket"], "left_anti").unionByName(matchable)
    )


def _links_in_tiles(
    placed: DataFrame, frames: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Find edges between components. A tile is a pair of a bucket's blocks, at least one outside its main component."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        is_match = (
            pairwise_jaccard(
                [likeness.uses(frame) for frame in tile["frame"].to_pylist()]
            )
            >= likeness.threshold
        )
        src_idx, dst_idx = np.nonzero(is_match & (components[:, None] < components))
        forest = label_components(
            pa.table({"src": components[src_idx], "dst": components[dst_idx]})
        )
        return forest.rename_columns(["src", "dst"])

    is_outer = col("component") != col("main")
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    row_hash = xxhash64("doc_id", "bucket")
    assignments = (
        lookup_join(placed, _unresolved_buckets(placed, likeness), ["bucket"], "inner")
        .withColumn(
            "block",
            when(is_outer, pmod(row_hash, n_outer)).otherwise(
                n_outer + pmod(row_hash, n_inner)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
                )
            ),
        )
        .filter("block != partner")
        .selectExpr(
            "doc_id",
            "component",
            "bucket",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    tile_keys = ["bucket", "low", "high"]
    tiles = repartition_by_keys(
        lookup_join(assignments, frames, ["doc_id"], "inner"), tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(build_spanning_forest, "src bigint, dst bigint").filter(
        "src != dst"
    )
