"""Build training sequences using dataset decomposition (Pouransari et al., 2024).

Each document is split into power-of-two chunks, which are bucketed by length for batch sampling. Every chunk is a
complete sequence, so no padding is needed and attention never crosses document boundaries.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from selfsame.llm.batches import map_slices
from selfsame.llm.corpus import prepare_texts
from selfsame.llm.tokens.encoder import BATCH_BYTES, ID_BYTES, WordEncoder
from selfsame.sources.scratch import new_scratch_path

MAX_LENGTH = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = MAX_LENGTH,
    target: str | None = None,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and write the chunks as Parquet partitioned by length.

    ``target`` must not already exist and defaults to a new shared scratch path. No text or token ids are shuffled.

    Returns the written sequences: ``doc_id``, the ``start`` offset in the document, ``ids`` as little-endian uint32,
    ``doc_tokens``, a unique ``sequence_id``, and ``length``. Null or empty text yields one sequence containing only
    ``end_id``. The package conventions for ids, extra columns and empty tables apply.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    encoder = WordEncoder(tokenizer_path)
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")

    def chunk_documents(doc_ids: list[int], texts: list[str]) -> Iterator[tuple]:
        for doc_id, text_ids in zip(doc_ids, encoder.encode(texts)):
            ids = text_ids + eos_bytes
            start = 0
            doc_tokens = len(text_ids) // ID_BYTES + 1
            for length in power_of_two_lengths(doc_tokens, max_length):
                yield doc_id, start, length, ids[
                    start * ID_BYTES : (start + length) * ID_BYTES
                ], doc_tokens
                start += length

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    chunks = map_slices(prepare_texts(docs), chunk_documents, schema, BATCH_BYTES)
    sequences = chunks.withColumn("sequence_id", monotonically_increasing_id())
    path = target or new_scratch_path(docs.sparkSession, "sequences")
    sequences.write.parquet(path, partitionBy="length", compression="zstd")
    return (
        docs.sparkSession.read.schema(sequences.schema)
        .parquet(path)
        .select(*sequences.columns)
    )


def power_of_two_lengths(total: int, max_length: int) -> list[int]:
    """Decompose ``total`` into the fewest powers of two no larger than ``max_length``, in descending order."""
    n_full, remainder = divmod(total, max_length)
    return [max_length] * n_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
