"""Streaming byte-level BPE encoder and decoder whose output matches the ``tokenizers`` library.

The merge list bounds how far back new input can change the tokenization. The encoder buffers that many bytes and
emits everything before them, so its state has constant size even within an arbitrarily long word.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from muster.llm.batches import map_texts, lengths_to_offsets
from muster.llm.columns import expand_struct
from muster.llm.merges import MergeList
from muster.llm.word_starts import END_OF_TEXT, WordSplitter

CHUNK_BYTES = 4 << 20
_IDS_PER_CHUNK = 1 << 16

# Sentinel id that the encoder emits for END_OF_TEXT.
END_OF_TEXT_ID = -1


class StreamEncoder:
    """Encodes arbitrarily chunked UTF-8 bytes into token ids.

    The ``END_OF_TEXT`` byte terminates a text and is encoded as ``END_OF_TEXT_ID``.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._whole = {**merges.special_ids, END_OF_TEXT: END_OF_TEXT_ID}
        longest_first = sorted(merges.special_ids, key=len, reverse=True)
        self._splitter = WordSplitter(
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        # A word boundary needs two characters of lookahead, or more if a special token could start there.
        self._unsettled = max(map(len, self._whole)) + 8
        self._margin = max(merges.lookahead, self._unsettled)
        self.pending = b""
        self._emitted = 0

    def feed(self, chunk: bytes) -> np.ndarray:
        """Return the ids that further input cannot change. A trailing ``END_OF_TEXT`` flushes the buffer."""
        data = self.pending + chunk
        stable_end = (
            len(data)
            if data.endswith(END_OF_TEXT)
            else max(len(data) - self._unsettled, 0)
        )
        word_starts = np.append(self._splitter.starts(data), len(data))
        word_starts = word_starts[: np.searchsorted(word_starts, stable_end, "right")]
        word_starts[0] = self._emitted
        ids = self._encode_words(data, word_starts)
        encoded_end = int(word_starts[-1])
        if stable_end - encoded_end > 2 * self._margin:
            stable_ids, consumed = self._merges.stable_tokens(
                data[encoded_end:stable_end], self._margin
            )
            ids = np.append(ids, np.array(stable_ids, np.int32))
            encoded_end = encoded_end + consumed
        # A token may end mid-character, but the splitter needs complete characters, so back up to a UTF-8 boundary.
        pending_start = encoded_end
        while 0 < pending_start < len(data) and data[pending_start] & 0xC0 == 0x80:
            pending_start -= 1
        self.pending, self._emitted = data[pending_start:], encoded_end - pending_start
        return ids

    def _encode_words(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        if len(offsets) < 2:
            return np.empty(0, np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        return (
            self._merges.encode_words(words.dictionary, self._whole)
            .take(words.indices)
            .flatten()
            .to_numpy()
        )

    def encode_texts(self, texts: pa.Array) -> np.ndarray:
        """Encode all texts into one flat array of ids, with ``END_OF_TEXT_ID`` after each text."""
        data = END_OF_TEXT.join(
            [*texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
        )
        return np.concatenate(
            [
                self.feed(data[i : i + CHUNK_BYTES])
                for i in range(0, len(data) + 1, CHUNK_BYTES)
            ]
        )


class StreamDecoder:
    """Decodes arbitrarily chunked token ids into text, buffering up to three bytes of an incomplete character."""

    def __init__(self, merges: MergeList):
        self._tokens = merges.tokens
        self.pending = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Return the fully decoded characters. Unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD."""
        tokens = self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        data = (
            self.pending
            + tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[consumed:]
        return text

    def decode_texts(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(END_OF_TEXT_ID).to_numpy()
        offsets = lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        return [
            self._decode(flat_ids[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]

    def _decode(self, ids: np.ndarray) -> str:
        chunk_ends = range(_IDS_PER_CHUNK, len(ids) + _IDS_PER_CHUNK, _IDS_PER_CHUNK)
        return "".join(
            self.feed(ids[end - _IDS_PER_CHUNK : end], final=end >= len(ids))
            for end in chunk_ends
        )


def _split_ids_by_text(ids: np.ndarray) -> pa.ListArray:
    text_ends = np.flatnonzero(ids == END_OF_TEXT_ID)
    offsets = np.append(0, text_ends - np.arange(len(text_ends)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), ids[ids != END_OF_TEXT_ID]
    )


def encode(
    documents: DataFrame,
    merges: MergeList,
    text: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``decode_again`` is set, the round-tripped text as ``decoded``.

    No special tokens are inserted, but those that appear in the text are mapped to their ids. Null or empty text
    produces no ids. Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    gives empty output. Existing columns with the same names are overwritten.
    """
    encoder = StreamEncoder(merges)
    decoder = StreamDecoder(merges)

    def encode_batch(texts: pa.Array) -> list:
        ids = _split_ids_by_text(encoder.encode_texts(texts))
        return [ids, decoder.decode_texts(ids)] if decode_again else [ids]

    output_schema = (
        "token_ids array<int>, decoded string"
        if decode_again
        else "token_ids array<int>"
    )
    return expand_struct(
        documents, map_texts(text, encode_batch, output_schema, CHUNK_BYTES)
    )


def decode(token_ids: Column | str, merges: MergeList) -> Column:
    """Decode an array of token ids into text, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    decoder = StreamDecoder(merges)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array(decoder.decode_texts(ids), pa.string())

    return arrow_udf(decode_batches, "string")(token_ids)
