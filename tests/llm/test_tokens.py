import struct
from collections import defaultdict
from hashlib import sha256
from pathlib import Path
from random import Random
from zlib import crc32

import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from selfsame.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    packed_sequences,
    token_round_trips,
)
from selfsame.llm.tokens.bpe import (
    Decoder,
    decode_documents,
    encode_documents,
    repair_chunk_boundaries,
    split_chunks,
)
from selfsame.llm.tokens.encoder import WordEncoder, resolve_tokenizer_path
from selfsame.llm.tokens.packing import power_of_two_lengths, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents,
    generate_prose,
)
from tests.support import make_df, listed

# Text fragments that commonly expose tokenizer bugs.
FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        " ",
        "\x1c",
        "\x85",
        "\0",
    ),
    *(
        "the",
        "Word",
        "ÉCOLE",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "ǅ",
        "ʰ",
        "ª",
        "é",
        "́",
        "漢字",
        "😀",
        "слово",
        "x" * 70,
    ),
    *(
        "'s",
        "'LL",
        "'",
        ".",
        ",",
        "!?",
        "-",
        "_",
        "7",
        "2024",
        "²",
        "<|endoftext|>",
        "<|",
        "|>",
    ),
]


def generate_edge_case_texts(count, max_fragments):
    rng = Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def encode_with_reference(tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_word_encoder_matches_reference_tokenizer(name):
    encoder = WordEncoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    codepoint_texts = [
        f"{chr(code)} a{chr(code)}{chr(code + 1)}. {chr(code)}b.\nc"
        for code in range(0x600)
    ]
    vocabulary_text = " ".join(
        tokenizer.decode([token_id]).removesuffix("</w>") for token_id in range(49_000)
    )
    texts = [
        *generate_edge_case_texts(10_000, 9),
        *codepoint_texts,
        *filter(None, EDGE_CASE_TEXTS),
        vocabulary_text,
    ]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == encode_with_reference(tokenizer, text), repr(text[:200])
    for batch in ([], [""], [" "], ["a"], ["."], ["", "ab", ""]):
        assert encoder.encode(batch) == [
            encode_with_reference(tokenizer, text) for text in batch
        ]


def test_rejects_tokenizer_that_adds_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="each word by itself"):
        WordEncoder(str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize("step", [1, 3, 10])
def test_repairs_arbitrary_chunk_boundaries(step):
    encoder = WordEncoder(resolve_tokenizer_path(BYTE_TOKENIZER))
    texts = generate_edge_case_texts(2_000, 30)
    token_sizes = Decoder(encoder.tokenizer).sizes
    chunked = [
        [text[start : start + step].encode() for start in range(0, len(text), step)]
        for text in texts
    ]
    unrepaired_ids = b"".join(
        encoder.encode([chunk.decode() for chunks in chunked for chunk in chunks])
    )
    expected_ids = [encode_with_reference(encoder.tokenizer, text) for text in texts]
    assert unrepaired_ids != b"".join(expected_ids)
    assert (
        repair_chunk_boundaries(encoder, token_sizes, chunked, unrepaired_ids)
        == expected_ids
    )
    assert repair_chunk_boundaries(encoder, token_sizes, [[], []], b"") == [b"", b""]


def test_chunk_boundaries_are_content_defined():
    text = generate_prose(1, 20_000).encode()
    chunks = split_chunks(text, 256)
    shifted_chunks = split_chunks(b"Something in front. " + text, 256)
    assert b"".join(chunks) == text and 200 < len(text) / len(chunks) < 400
    assert len(set(chunks) - set(shifted_chunks)) <= 2


def test_reuses_shared_chunks_without_changing_token_ids(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    passage = generate_prose(0, 300)
    texts = [
        f"{generate_prose(seed, 7 * seed)} {passage} {generate_prose(seed + 9, 30)}"
        for seed in range(1, 5)
    ] + [generate_prose(7, 300)]
    encoded = list(
        collect_by_id(
            encode_documents(
                make_documents(spark, texts).coalesce(2), path, chunk_bytes=64
            )
        ).values()
    )
    tokenizer = Tokenizer.from_file(path)
    assert [row["ids"] for row in encoded] == [
        encode_with_reference(tokenizer, text) for text in texts
    ]
    assert [row["n_shared_chunks"] > 0.6 * row["n_chunks"] for row in encoded] == [
        True
    ] * 4 + [False]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    rng = Random(1)
    id_lists = [
        list(range(50_257)),
        [60_000, 64],
        [],
        *(rng.choices(range(256), k=12) for _ in range(500)),
    ]
    rows = [
        *enumerate(struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists),
        (len(id_lists), None),
    ]
    decoded = collect_column(
        decode_documents(make_df(spark, rows, "doc_id bigint, ids binary"), path),
        "text",
    )
    assert decoded == [
        *Tokenizer.from_file(path).decode_batch(id_lists, skip_special_tokens=False),
        "",
    ]


def test_corpus_encode_decode_round_trip(spark, corpus_folder, corpus_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    ids = {
        doc_id: encode_with_reference(tokenizer, text)
        for doc_id, text in corpus_texts.items()
    }
    assert listed(
        token_round_trips(spark, corpus_folder),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            doc_id,
            len(ids[doc_id]) // 4,
            sha256(ids[doc_id]).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(corpus_texts.items())
    ]


@pytest.mark.parametrize(
    "total, lengths",
    [
        (1, [1]),
        (7, [4, 2, 1]),
        (8, [8]),
        (9, [8, 1]),
        (16, [8, 8]),
        (29, [8, 8, 8, 4, 1]),
    ],
)
def test_power_of_two_lengths(total, lengths):
    assert power_of_two_lengths(total, 8) == lengths


def test_each_token_is_packed_into_exactly_one_unpadded_sequence(
    spark, corpus_folder, corpus_texts
):
    sequences_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    rows = packed_sequences(spark, corpus_folder).orderBy("start").collect()
    for row in rows:
        sequences_by_doc[row.doc_id].append(row)
    assert sequences_by_doc.keys() == corpus_texts.keys() and len(
        {row.sequence_id for row in rows}
    ) == len(rows)
    assert {(row.offset, row.length) for row in rows} == {
        (0, 2**power) for power in range(13)
    }

    for doc_id, text in corpus_texts.items():
        ids = encode_with_reference(tokenizer, text) + struct.pack("<I", 2)
        start = 0
        for sequence in sequences_by_doc[doc_id]:
            expected_ids = ids[4 * start : 4 * (start + sequence.length)]
            assert (sequence.start, sequence.ids_crc32, sequence.doc_tokens) == (
                start,
                crc32(expected_ids),
                len(ids) // 4,
            )
            start += sequence.length
        assert start == len(ids) // 4


def test_packed_output_is_partitioned_by_length(spark, tmp_path):
    docs = make_documents(spark, ["a b c d e f", None])
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    packed_df = pack_documents(
        docs, path, end_id=2, max_length=2, target=str(tmp_path / "packed")
    )
    assert listed(packed_df, "doc_id", "start", "length") == [
        (0, 0, 2),
        (0, 2, 2),
        (0, 4, 2),
        (0, 6, 1),
        (1, 0, 1),
    ]
    assert {Path(file).parent.name for file in packed_df.inputFiles()} == {
        "length=1",
        "length=2",
    }
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs, path, end_id=2, max_length=12)
