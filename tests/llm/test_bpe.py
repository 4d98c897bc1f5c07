import os
import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm import bpe, queries
from muster.llm.bpe import END_OF_TEXT_ID, StreamDecoder, StreamEncoder
from muster.llm.merges import MergeList
from muster.llm.word_starts import END_OF_TEXT
from muster.workspace import create_small_dataframe
from tests.llm.corpus import (
    create_edge_case_df,
    collect_sorted,
    create_documents_df,
    sha256,
)

TEXT_FRAGMENTS = [
    *"'' \n\tstrelvdma1.é日😀  \x1c",
    "  ",
    "<|endoftext|>",
    "<|end",
    "'ll",
    "'re",
]
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def encode_in_chunks(merges, text, chunk_bytes):
    """Encode the text in chunks and return its token IDs and the peak number of buffered bytes."""
    encoder = StreamEncoder(merges)
    data = text.encode() + END_OF_TEXT
    ids, max_buffered = [], 0
    for start in range(0, len(data), chunk_bytes):
        ids += encoder.feed(data[start : start + chunk_bytes]).tolist()
        max_buffered = max(max_buffered, len(encoder.pending))
    assert ids.pop() == END_OF_TEXT_ID
    return ids, max_buffered


def test_round_trip_matches_reference_tokenizer(spark, corpus, tokenizer):
    data_dir, texts = corpus
    for row, text in zip(
        collect_sorted(queries.token_round_trip(spark, data_dir)), texts, strict=True
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), sha256(",".join(map(str, ids))), sha256(decoded))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    pieces=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=50),
    chunk_bytes=st.integers(1, 40),
)
def test_token_ids_are_independent_of_chunk_boundaries(
    merges, tokenizer, pieces, chunk_bytes
):
    text = "".join(pieces)
    assert (
        encode_in_chunks(merges, text, chunk_bytes)[0]
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_unicode_tokenization_matches_reference_tokenizer(merges, tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, sys.maxunicode, 53),
    ]
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert (
        encode_in_chunks(merges, text, 50_001)[0]
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123456789", "=-'", " \n", "éü日本"]
)
def test_buffer_size_is_bounded_for_very_long_words(merges, tokenizer, alphabet):
    text = "".join(Random(0).choices(alphabet, k=5 * merges.lookahead)) + "s end"
    ids, max_buffered = encode_in_chunks(merges, text, merges.lookahead // 3)
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert max_buffered <= 2 * merges.lookahead + 32


def test_lookahead_covers_merge_chain_where_last_byte_changes_first_token():
    letters = b"abcdefgh"
    pairs = [letters[start : start + 2] for start in reversed(range(7))]
    chained_merges = MergeList(
        SINGLE_BYTES + pairs,
        [(*pair, 256 + rank) for rank, pair in enumerate(pairs)],
        {},
    )
    assert (
        encode_in_chunks(chained_merges, "abcdefg", 99)[0][0]
        != encode_in_chunks(chained_merges, "abcdefgh", 99)[0][0]
    )
    assert chained_merges.lookahead == 7


def test_rejects_non_streamable_tokenizers():
    with pytest.raises(ValueError, match="used before it is made"):
        MergeList([*SINGLE_BYTES, b"ab", b"abc"], [(256, 99, 257), (97, 98, 256)], {})
    with pytest.raises(ValueError, match="byte-level"):
        MergeList.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_incremental_decoding_of_random_ids_matches_reference_tokenizer(
    merges, tokenizer
):
    rng = Random(1)
    ids = [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(3000)]
    decoder, text = StreamDecoder(merges), ""
    for position, token_id in enumerate(ids, 1):
        text += decoder.feed(np.array([token_id]), final=position == len(ids))
        assert len(decoder.pending) <= 3
    assert text == tokenizer.decode(ids, skip_special_tokens=False)


def test_encodes_texts_spanning_multiple_chunks(merges, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 7)
    texts = ["", "naïve 日本語 text, " * 9, "", "x"]
    expected = [
        token_id
        for text in texts
        for token_id in (*tokenizer.encode(text).ids, END_OF_TEXT_ID)
    ]
    assert StreamEncoder(merges).encode_texts(pa.array(texts)).tolist() == expected


def test_decoding_skips_null_and_unknown_ids(spark, merges):
    ids_df = create_small_dataframe(
        spark,
        [([15496, None, 995, -3, 99_999],), (None,), ([],), ([50256],)],
        "ids array<int>",
    )
    texts = [row[0] for row in ids_df.select(bpe.decode("ids", merges)).collect()]
    assert texts == ["Hello world", "", "", "<|endoftext|>"]


def test_handles_edge_case_and_empty_inputs(spark, merges):
    rows = bpe.encode(
        create_edge_case_df(spark, "Hello", "token_ids", "Decoded"),
        merges,
        decode_again=True,
    ).collect()
    assert [(row.token_ids, row.decoded, row.record) for row in rows] == [
        ([15496], "Hello", "record")
    ] * 3
    assert bpe.encode(create_documents_df(spark, []), merges).collect() == []
