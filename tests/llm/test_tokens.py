"""Test byte-level BPE and token files against reference tokenizers, including round trips."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopgraph.llm import byte_bpe
from shopgraph.llm.queries import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from shopgraph.llm.token_files import read_document, read_token_files, write_token_files
from shopgraph.llm.token_format import TokenFile, TokenFileWriter, pack, unpack
from shopgraph.llm.word_cache import CachingEncoder
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.rows import make_df

EDGE_CASE_FRAGMENTS = [
    *"aAJjΣİ.,' \n7",
    "\u030c",
    "\u0338",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def word_tokenizer() -> tuple[Tokenizer, CachingEncoder]:
    reference = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    return reference, CachingEncoder(reference.to_str())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Odd and random texts, a repeated row and one without an id, in the order in which files hold them."""
    rng = random.Random(7)
    fragments = [
        *"abcdeSTU  \n\t'.,-07éß\u0301\u00a0\u2028中🙂",
        "'s",
        "'ll",
        " the",
        "ing",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(4000))) for _ in range(200)
    ]
    doc_rows = list(zip(range(-50, 10**6, 7), texts))
    return [*doc_rows, doc_rows[-1], (None, "no id")]


@pytest.fixture(scope="module")
def ranks(spark) -> dict[bytes, int]:
    return byte_bpe.read_ranks(spark, resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.mark.parametrize(
    "pattern", [byte_bpe.SPLIT_PATTERN, r"\S+ ?|\s"], ids=["usual", "blanks trail"]
)
def test_encode_matches_tiktoken_and_round_trips(spark, rows, ranks, pattern):
    reference = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = byte_bpe.encode(documents(spark, rows), ranks, pattern, block_bytes=1)
    expected = [
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(byte_bpe.decode(encoded_df, ranks)) == [
        expected[-1],
        *expected[:-1],
    ]


@pytest.mark.parametrize(
    "given_rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_encode_handles_empty_input(spark, ranks, given_rows):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, given_rows), ranks), ranks
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, (), b"") for doc_id, _ in given_rows
    ]


def test_unknown_ids_decode_to_null(spark, ranks):
    token_sequences = [[ranks[b"a"]], None, [None], [-1], [0, 10**6]]
    decoded_df = byte_bpe.decode(
        make_df(spark, "n int, ids array<int>", enumerate(token_sequences)), ranks
    )
    assert [
        row[1] for row in collect_sorted_rows(decoded_df.select("n", "decoded"))
    ] == [b"a", None, None, None, None]


@given(st.data(), st.integers(1, 32))
def test_pack_produces_little_endian_bitstream(data, bits):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=40))
    packed = pack(np.array(ids, np.uint32), bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert int.from_bytes(packed, "little") == sum(
        token << (pos * bits) for pos, token in enumerate(ids)
    )
    assert unpack(packed, bits)[: len(ids)].tolist() == ids


def test_token_format_supports_random_access_and_rejects_invalid_input():
    tokens_by_doc = {
        doc_id: np.arange(doc_id, 3 * doc_id, dtype=np.uint32) for doc_id in range(30)
    }
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits=7)
    for block in (range(11), range(11, 30)):
        writer.add_block(
            list(block),
            [len(tokens_by_doc[i]) for i in block],
            np.concatenate([tokens_by_doc[i] for i in block]),
        )
    writer.finish()
    content = stream.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert all(
        token_file.document(doc_id).tolist() == ids.tolist()
        for doc_id, ids in tokens_by_doc.items()
    )
    with pytest.raises(KeyError):
        token_file.document(30)
    with pytest.raises(ValueError, match="finished"):
        TokenFile(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="fit"):
        pack(np.array([128], np.uint32), 7)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=500, deadline=None)
def test_caching_encoder_matches_full_text_encoding(word_tokenizer, texts):
    reference, encoder = word_tokenizer
    offsets, ids = encoder.encode([text.encode() for text in texts])
    assert encoder.goes_by_pieces
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_document_order(
    spark, rows, tmp_path, set_conf, name
):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": str(
                name == WORD_TOKENIZER_FILE
            )
        }
    )
    output_dir = tmp_path / "token files"
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    manifest_df = write_token_files(
        documents(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(name),
        2,
        file_bytes=200_000,
    )
    token_sequences = [
        (*reference.encode(text or "", add_special_tokens=False).ids, 2)
        for _, text in rows
    ]
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, token_sequences), initial=0),
            token_sequences,
        )
    )

    # Simulate an orphaned partial file from a failed task attempt.
    (output_dir / "data" / "00000000-000000-lost.tokens").write_bytes(b"half a block")
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == [
        expected[-1],
        *expected[:-1],
    ]
    assert manifest_df.count() > 1
    assert tuple(read_document(output_dir.as_uri(), rows[99][0])) == token_sequences[99]
    assert sum(
        path.stat().st_size for path in (output_dir / "data").iterdir()
    ) < 2.05 * sum(map(len, token_sequences))
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []),
            str(output_dir),
            resolve_tokenizer_path(name),
            end_id=2,
        )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(WORD_TOKENIZER_FILE),
            2,
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
