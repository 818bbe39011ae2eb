"""Exact deduplication using Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are spilled to shared storage and partitioned into buckets by hash prefix. Each bucket that fits in memory is
deduplicated with an open-addressing hash table that compares full contents. Oversized buckets are spilled again and
recursively partitioned with a prefix one digit longer. Hashes only route records; they never determine equality.
"""

import math
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, substring, zeroifnull
from xxhash import xxh3_64_intdigest

from selfsame.llm.corpus import (
    apply_in_key_batches,
    stored,
    stores_result,
    prepare_texts,
)
from selfsame.operators.relational import lookup_join

BUCKET_BYTES = 32 << 20

# Memory overhead per hash table entry, excluding its content.
_ENTRY_BYTES = 256


@stores_result
def find_exact_copies(
    docs: DataFrame,
    fold_case: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
    first_digits: int | None = None,
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case if ``fold_case`` is set.

    Returns ``doc_id``, ``keep_id`` (the largest id in the group), ``group_size``, ``kept`` and ``text_sha256``
    (computed after any case folding). Null and empty texts form one group. The package's conventions for ids, extra
    columns and empty tables apply.

    Args:
        bucket_bytes: Maximum size of a hash table, unless a single text exceeds it.
        first_digits: Length in hex digits of the hash prefix for the first partitioning pass. By default, long enough
            for most buckets to fit in memory.
    """
    contents = prepare_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    schema = "doc_id bigint, stand_in bigint, copies bigint, text_sha256 string, size bigint, content binary"
    spilled = stored(
        contents.mapInArrow(partial(_deduplicate_within_batches, fold_case), schema)
    )
    records = spilled.filter("doc_id = stand_in").drop("stand_in")
    groups = _resolve(
        records,
        first_digits or _choose_prefix_length(records, bucket_bytes),
        bucket_bytes,
    )
    return lookup_join(
        spilled.select("doc_id", "stand_in", "text_sha256"),
        groups,
        ["stand_in"],
        "inner",
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id = keep_id AS kept"),
        "text_sha256",
    )


class ContentTable:
    """Open-addressing hash table with linear probing that tracks the largest id and count per distinct content."""

    def __init__(self, max_entries: int):
        self.slots = [-1] * (2 * max_entries + 1)
        self.contents: list[bytes] = []
        self.keep_ids: list[int] = []
        self.sizes: list[int] = []

    def add(self, content: bytes, doc_id: int, copies: int) -> int:
        """Add ``copies`` occurrences of ``content`` and return its entry index."""
        slot = xxh3_64_intdigest(content) % len(self.slots)
        while (entry := self.slots[slot]) >= 0:
            if self.contents[entry] == content:
                self.keep_ids[entry] = max(self.keep_ids[entry], doc_id)
                self.sizes[entry] += copies
                return entry
            slot = (slot + 1) % len(self.slots)
        self.slots[slot] = len(self.contents)
        self.contents.append(content)
        self.keep_ids.append(doc_id)
        self.sizes.append(copies)
        return self.slots[slot]


def _deduplicate_within_batches(
    fold_case: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pick one representative per distinct text in each batch, so a frequent text is shuffled only once per batch."""
    for batch in batches:
        table, doc_ids = ContentTable(batch.num_rows), batch["doc_id"].to_pylist()
        contents = (
            content.as_py().lower() if fold_case else content.as_py()
            for content in batch["content"]
        )
        entries = [
            table.add(content, doc_id, 1) for content, doc_id in zip(contents, doc_ids)
        ]
        merged = pa.record_batch(
            {
                "stand_in": pa.array(table.keep_ids, pa.int64()),
                "copies": pa.array(table.sizes, pa.int64()),
                "text_sha256": pa.array(
                    [sha256(content).hexdigest() for content in table.contents],
                    pa.string(),
                ),
                "size": pa.array(
                    [len(content) + _ENTRY_BYTES for content in table.contents],
                    pa.int64(),
                ),
            }
        ).take(pa.array(entries, pa.int64()))
        payloads = [
            table.contents[entry] if table.keep_ids[entry] == doc_id else None
            for entry, doc_id in zip(entries, doc_ids)
        ]
        yield merged.add_column(0, "doc_id", batch["doc_id"]).append_column(
            "content", pa.array(payloads, pa.binary())
        )


def _choose_prefix_length(records: DataFrame, bucket_bytes: int) -> int:
    """Choose a hash prefix length that gives half-full buckets and enough buckets per task to balance the load."""
    total_bytes = records.agg(zeroifnull(F.sum("size"))).first()[0]
    n_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return math.ceil(
        math.log(max(2 * total_bytes / bucket_bytes, 16 * n_partitions), 16)
    )


def _resolve(records: DataFrame, digits: int, bucket_bytes: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each spilled record, keyed by its id in ``stand_in``."""
    bucketed = records.withColumn("bucket", substring("text_sha256", 1, digits))
    oversized = stored(
        bucketed.select("bucket", "text_sha256", "size")
        .distinct()
        .groupBy("bucket")
        .agg(F.sum("size").alias("load"), count("*").alias("entries"))
        .filter((col("load") > bucket_bytes) & (col("entries") > 1))
    )

    def group_duplicates(df: DataFrame) -> DataFrame:
        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _group_bucket(batches, bucket_bytes // _ENTRY_BYTES + 1)

        buckets = df.select("bucket", "doc_id", "copies", "content").groupBy("bucket")
        return buckets.applyInArrow(
            process_bucket, "stand_in bigint, keep_id bigint, group_size bigint"
        )

    if oversized.isEmpty():
        return apply_in_key_batches(bucketed, "bucket", group_duplicates)
    overflow_groups = _resolve(
        stored(lookup_join(bucketed, oversized, ["bucket"], "left_semi")),
        digits + 1,
        bucket_bytes,
    )
    return apply_in_key_batches(
        lookup_join(bucketed, oversized, ["bucket"], "left_anti"),
        "bucket",
        group_duplicates,
    ).unionByName(overflow_groups)


def _group_bucket(
    batches: Iterator[pa.RecordBatch], max_entries: int
) -> pa.RecordBatch:
    """Group a bucket's duplicates by streaming it through a hash table that stores each distinct content once."""
    table = ContentTable(max_entries)
    doc_ids = []
    entries = []
    for batch in batches:
        columns = batch.to_pydict()
        doc_ids += columns["doc_id"]
        entries += map(
            table.add, columns["content"], columns["doc_id"], columns["copies"]
        )
    groups = pa.record_batch(
        {"keep_id": table.keep_ids, "group_size": table.sizes}
    ).take(entries)
    return groups.add_column(0, "stand_in", pa.array(doc_ids, pa.int64()))
