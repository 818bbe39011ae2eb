"""Byte-level BPE that encodes passages shared between documents only once.

Content-defined chunking with a rolling hash splits each text so that duplicates and shared passages produce identical
chunks at any offset. A chunk that occurs in several documents is encoded from the first one, and the others reuse its
token ids. Because a chunk boundary can fall inside a word, the boundaries are repaired afterwards.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, count, struct
from tokenizers import Tokenizer, decoders
from tokenizers.pre_tokenizers import ByteLevel

from selfsame.llm.batches import compress_texts, decompress_text, map_rows, map_slices
from selfsame.llm.corpus import (
    split_by_bloom_filter,
    stored,
    stores_result,
    prepare_texts,
)
from selfsame.llm.hashing import digest, rolling_hashes
from selfsame.llm.tokens.encoder import BATCH_BYTES, ID_BYTES, WordEncoder
from selfsame.operators.relational import lookup_join

CHUNK_BYTES = 1024

# The rolling hash window that determines a chunk boundary, and the number of positions hashed per block.
_CONTEXT_BYTES = 32
_BLOCK_BYTES = 1 << 16

# Lookup table of bytes that can end a UTF-8 whitespace character. The highest one is U+3000, the ideographic space.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text exactly as the tokenizer would without chunking, adding no special tokens.

    Returns ``doc_id``, ``ids`` as little-endian unsigned 32-bit integers, ``n_tokens``, ``n_chunks`` (of about
    ``chunk_bytes`` each) and ``n_shared_chunks``. Null or empty text yields no tokens. The package's conventions for
    ids, extra columns and empty tables apply.

    ``round_trip`` adds the decoded ``text``, avoiding the second Python process per task that calling
    ``decode_documents`` on the result would need.
    """
    encoder = WordEncoder(tokenizer_path)
    corpus = prepare_texts(docs)
    decoder = Decoder(encoder.tokenizer)

    def encode(
        doc_ids: list[int], frames: list[bytes], shared: list[list[dict] | None]
    ) -> Iterator[tuple]:
        documents = [
            split_chunks(decompress_text(frame), chunk_bytes) for frame in frames
        ]
        ids_by_digest = {
            chunk["chunk"]: decompress_text(chunk["ids"])
            for chunk in chain.from_iterable(filter(None, shared))
        }
        ids_by_chunk = {
            chunk: ids_by_digest.get(digest(chunk))
            for chunk in chain.from_iterable(documents)
        }
        n_shared = [
            sum(ids_by_chunk[chunk] is not None for chunk in chunks)
            for chunks in documents
        ]
        unshared_chunks = [chunk for chunk, ids in ids_by_chunk.items() if ids is None]
        ids_by_chunk.update(
            zip(
                unshared_chunks,
                encoder.encode([chunk.decode() for chunk in unshared_chunks]),
            )
        )
        concatenated_ids = b"".join(
            ids_by_chunk[chunk] for chunk in chain.from_iterable(documents)
        )
        ids = repair_chunk_boundaries(
            encoder, decoder.sizes, documents, concatenated_ids
        )
        columns = [
            doc_ids,
            ids,
            (len(token_ids) // ID_BYTES for token_ids in ids),
            map(len, documents),
            n_shared,
        ]
        return zip(*columns, map(decoder.decode, ids)) if round_trip else zip(*columns)

    joined_df = _join_compressed_texts(
        corpus, _encode_shared_chunks(corpus, encoder, chunk_bytes), "left"
    )
    schema = "doc_id bigint, ids binary, n_tokens bigint, n_chunks bigint, n_shared_chunks bigint"
    return map_slices(
        joined_df,
        encode,
        f"{schema}, text string" if round_trip else schema,
        BATCH_BYTES,
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. Special tokens are included, and invalid UTF-8 becomes U+FFFD.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    decoder = Decoder(Tokenizer.from_file(tokenizer_path))

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            (decoder.decode(ids.as_py() or b"") for ids in batch), pa.string()
        )

    return encoded.withColumn("text", decode("ids"))


class Decoder:
    """A byte-level decoder backed by tables of token bytes and ``sizes``. Unknown ids map to a final empty token."""

    def __init__(self, tokenizer: Tokenizer):
        token_bytes = [*_token_bytes(tokenizer), b""]
        self.tokens = pa.array(token_bytes, pa.large_binary())
        self.sizes = np.array([len(token) for token in token_bytes])

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens.take(
            np.minimum(np.frombuffer(ids, "<u4"), len(self.tokens) - 1)
        )
        return (
            tokens.buffers()[2][: tokens.total_values_length]
            .to_pybytes()
            .decode(errors="replace")
        )


def split_chunks(data: bytes, chunk_bytes: int) -> list[bytes]:
    """Split UTF-8 at character boundaries where the rolling hash is small, skipping closely spaced candidates."""
    boundaries, prev_offset = [0], 0
    for block_start in range(0, len(data), _BLOCK_BYTES):
        hashes = rolling_hashes(
            data[block_start : block_start + _BLOCK_BYTES + _CONTEXT_BYTES - 1],
            _CONTEXT_BYTES,
        )
        for offset in (
            np.flatnonzero(hashes <= (2**64 - 1) // chunk_bytes)
            + block_start
            + _CONTEXT_BYTES
        ).tolist():
            if (
                offset - prev_offset >= _CONTEXT_BYTES
                and offset < len(data)
                and data[offset] & 0xC0 != 0x80
            ):
                boundaries.append(offset)
            prev_offset = offset
    return [
        data[start:end]
        for start, end in pairwise([*boundaries, len(data)])
        if start < end
    ]


def repair_chunk_boundaries(
    encoder: WordEncoder,
    token_sizes: np.ndarray,
    documents: Sequence[Sequence[bytes]],
    ids: bytes,
) -> list[bytes]:
    """Convert the concatenated ``ids`` of separately encoded chunks into the token ids of each full document.

    Starting at each word in which a chunk begins, words are re-encoded until one matches its chunked encoding exactly.
    A word starts at the beginning of a document or at a space preceded by non-whitespace. Every encoding has a token
    boundary there, and later tokens do not depend on earlier text, so it is safe to stop at the first match.
    """
    chunks = list(chain.from_iterable(documents))
    data = b"".join(chunks)
    token_starts = np.append(0, np.cumsum(token_sizes[np.frombuffer(ids, "<u4")]))
    byte_values = np.frombuffer(data, np.uint8)
    inner_starts = token_starts[1:-1]
    is_word_start = np.zeros(len(token_starts), bool)
    is_word_start[1:-1] = (
        byte_values[inner_starts] == ord(" ")
    ) & ~_IS_WHITESPACE_END_BYTE[byte_values[inner_starts - 1]]
    document_starts = np.cumsum(
        [0, *(sum(map(len, document)) for document in documents)]
    )
    is_word_start[np.searchsorted(token_starts, document_starts)] = True
    word_starts = token_starts[is_word_start]
    word_id_offsets = np.flatnonzero(is_word_start) * ID_BYTES

    def get_original_ids(first_word: int, end_word: int) -> bytes:
        return ids[word_id_offsets[first_word] : word_id_offsets[end_word]]

    chunk_boundaries = np.cumsum([len(chunk) for chunk in chunks[:-1]])
    pending, repaired = (
        set((np.searchsorted(word_starts, chunk_boundaries, "right") - 1).tolist()),
        {},
    )
    while pending:
        reencoded = encoder.encode(
            [
                data[word_starts[word] : word_starts[word + 1]].decode()
                for word in pending
            ]
        )
        changed = {
            word: new_ids
            for word, new_ids in zip(pending, reencoded)
            if new_ids != get_original_ids(word, word + 1)
        }
        repaired |= changed
        pending = {
            word + 1 for word in changed if word + 2 < len(word_starts)
        } - repaired.keys()

    first_words = np.searchsorted(word_starts, document_starts).tolist()
    segment_bounds = sorted({*first_words, *repaired, *(word + 1 for word in repaired)})
    segments = [
        repaired.get(start) or get_original_ids(start, end)
        for start, end in pairwise(segment_bounds)
    ]
    return [
        b"".join(segments[start:end])
        for start, end in pairwise(np.searchsorted(segment_bounds, first_words))
    ]


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes for each token id. Vocabularies keep printable bytes as is and map the rest to U+0100 onwards."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.decoder, decoders.ByteLevel
    ):
        raise ValueError("expected a byte-level tokenizer that keeps the text as it is")
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    unicode_to_byte = dict(
        zip(
            (code for code in alphabet if code > 255),
            sorted(set(range(256)) - set(alphabet)),
        )
    )
    added_tokens = tokenizer.get_added_tokens_decoder()
    return [
        (
            added_tokens[token_id].content.encode()
            if token_id in added_tokens
            else (tokenizer.id_to_token(token_id) or "")
            .translate(unicode_to_byte)
            .encode("latin-1")
        )
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]


def _join_compressed_texts(
    corpus: DataFrame, per_doc_df: DataFrame, how: str
) -> DataFrame:
    """Sort-merge join the compressed texts. A broadcast would run compression and encoding as two processes per task."""
    return compress_texts(corpus).join(per_doc_df.hint("merge"), "doc_id", how)


@stores_result
def _encode_shared_chunks(
    corpus: DataFrame, encoder: WordEncoder, chunk_bytes: int
) -> DataFrame:
    """Return the ``shared`` chunks (digest and compressed token ids) of each ``doc_id`` that has any.

    Only digests are grouped, so a chunk shared by many documents costs just one row per task.
    """

    def hash_chunks(doc_id: int, text: str) -> Iterator[tuple]:
        return (
            (doc_id, digest(chunk))
            for chunk in dict.fromkeys(split_chunks(text.encode(), chunk_bytes))
        )

    def encode_owned_chunks(
        frames: list[bytes], owned_digests: list[list[bytes]]
    ) -> Iterator[tuple]:
        chunks = {
            digest(chunk): chunk
            for frame in frames
            for chunk in split_chunks(decompress_text(frame), chunk_bytes)
        }
        digests = list(chain.from_iterable(owned_digests))
        return zip(
            digests,
            map(
                zstandard.compress,
                encoder.encode([chunks[key].decode() for key in digests]),
            ),
        )

    doc_chunks = stored(map_rows(corpus, hash_chunks, "doc_id bigint, chunk binary"))
    owners = stored(
        doc_chunks.groupBy("chunk")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("users"))
        .filter("users > 1")
        .groupBy("doc_id")
        .agg(collect_list("chunk").alias("owned"))
    )
    candidates, _ = split_by_bloom_filter(corpus, owners)
    owner_texts = _join_compressed_texts(candidates, owners, "inner").drop("doc_id")
    encodings = stored(
        map_slices(
            owner_texts, encode_owned_chunks, "chunk binary, ids binary", BATCH_BYTES
        )
    )
    shared_chunks = lookup_join(doc_chunks, encodings, ["chunk"], "inner")
    return shared_chunks.groupBy("doc_id").agg(
        collect_list(struct("chunk", "ids")).alias("shared")
    )
