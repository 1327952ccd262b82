"""Byte-pair encoding (BPE) and decoding of documents, using byte-level vocabularies from the `tokenizers` library.

Token ids match that library's output. Each distinct pre-token in a slice of texts is encoded once by a streaming
transducer, and ids are decoded by a state machine that buffers incomplete characters. No shuffle is required.
"""

import codecs
import json
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tarnhouse.llm.batches import apply_per_slice
from tarnhouse.llm.bpe_transducer import MergeTransducer
from tarnhouse.llm.pre_tokenizer import PreTokenizer
from tarnhouse.llm.tokens import get_bytes_and_offsets
from tarnhouse.sources.shipping import ship_library

_DECODE_BATCH_SIZE = 4096

# Byte-level vocabularies map these bytes to the same code point, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}


class IncrementalDecoder:
    """Decodes token ids incrementally, tracking any incomplete character and whether output has started."""

    def __init__(self, token_bytes: pa.Array, separator_length: int) -> None:
        """`token_bytes` holds each id's bytes prefixed with a separator, plus a final empty entry for unknown ids."""
        self._token_bytes = token_bytes
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._skip = separator_length

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Return the text completed by these ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, _ = get_bytes_and_offsets(
            self._token_bytes.take(
                np.asarray(ids, np.int64).clip(max=len(self._token_bytes) - 1)
            )
        )
        if len(data):
            data, self._skip = data[self._skip :], 0
        return self._utf8.decode(data.tobytes())

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the input ended in the middle of a character."""
        return self._utf8.decode(b"", final=True)


class BpeTokenizer:
    """A BPE tokenizer. It is pickled as its JSON definition, from which each process builds its lookup tables once."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        has_byte_decoder = spec["decoder"] is not None
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain BPE vocabularies are supported")
        if has_byte_decoder and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder is supported")

        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._pre_tokenizer = PreTokenizer(spec)
        self._symbols = np.array([vocab[char] for char in _BYTE_TO_CHAR], np.int32)
        self._last_symbols = np.array(
            [
                vocab[char + (model.get("end_of_word_suffix") or "")]
                for char in _BYTE_TO_CHAR
            ]
        )

        added_vocab = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added = pa.array(list(added_vocab), pa.string())
        self._added_ids = pa.array(
            [token_id.to_bytes(4, "little") for token_id in added_vocab.values()],
            pa.binary(),
        )

        self._separator = b"" if has_byte_decoder else b" "
        bytes_by_id = {
            token_id: _token_to_bytes(token, has_byte_decoder)
            for token, token_id in (vocab | added_vocab).items()
        }
        token_bytes = [
            self._separator + bytes_by_id[i] if i in bytes_by_id else b""
            for i in range(max(bytes_by_id) + 2)
        ]
        self._token_bytes = pa.array(token_bytes, pa.large_binary())

    @classmethod
    def from_file(cls, path: str) -> "BpeTokenizer":
        """Load a tokenizer from a local file on the driver. Executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return _load_tokenizer, (self._definition,)

    def encode(self, texts: Sequence[str]) -> pa.BinaryArray:
        """Encode each text as token ids packed as little-endian uint32. Special tokens in the text are recognized."""
        pre_tokens = pa.array(
            list(map(self._pre_tokenizer.split, texts)), pa.list_(pa.string())
        )
        dict_array = pre_tokens.flatten().dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._encode_pre_tokens(dict_array.dictionary).take(dict_array.indices)
        )
        return _build_binary_array(data, offsets[pre_tokens.offsets.to_numpy()])

    def decoder(self) -> IncrementalDecoder:
        """Create the decoder specified in the definition. If there is none, raw tokens are joined with spaces."""
        return IncrementalDecoder(self._token_bytes, len(self._separator))

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed ids to text, including special tokens. Trailing bytes of an incomplete id are ignored."""
        decoder = self.decoder()
        ids = np.frombuffer(packed_ids, "<u4", len(packed_ids) // 4)
        batches = (
            ids[start : start + _DECODE_BATCH_SIZE]
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        )
        return "".join(map(decoder.feed, batches)) + decoder.finish()

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.BinaryArray:
        data, offsets = get_bytes_and_offsets(pre_tokens)
        symbols = self._symbols[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._last_symbols[data[last_positions]]
        token_by_position = np.full(len(symbols), -1, "<i4")
        for positions, tokens in self.transducer.run(symbols, offsets):
            token_by_position[positions] = tokens
        token_starts = np.flatnonzero(token_by_position >= 0)
        packed_ids = _build_binary_array(
            token_by_position[token_starts], 4 * np.searchsorted(token_starts, offsets)
        )
        return pc.coalesce(
            self._added_ids.take(pc.index_in(pre_tokens, self._added)), packed_ids
        )


def encode_documents(
    df: DataFrame, tokenizer: BpeTokenizer, text_column: str = "text"
) -> DataFrame:
    """Add the columns `token_ids`, packed as little-endian uint32, and `n_tokens`.

    Null and empty texts have no tokens. Each row is encoded independently and is never truncated.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    token_ids = apply_per_slice(
        lambda texts: broadcast_tokenizer.value.encode(texts.to_pylist()),
        text_column,
        "binary",
    )
    return _with_token_count(df.withColumn("token_ids", token_ids))


def decode_documents(
    df: DataFrame, tokenizer: BpeTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a `decoded` column. Null ids decode to an empty string."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(packed_ids: pa.Array) -> pa.Array:
        return _decode_batch(broadcast_tokenizer.value, packed_ids)

    ship_library(df.sparkSession)
    return df.withColumn("decoded", arrow_udf(decode, "string")(ids_column))


def round_trip_documents(
    df: DataFrame, tokenizer: BpeTokenizer, text_column: str = "text"
) -> DataFrame:
    """Combine `encode_documents` and `decode_documents`, using one Python worker per task instead of two."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        packed_ids = broadcast_tokenizer.value.encode(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [packed_ids, _decode_batch(broadcast_tokenizer.value, packed_ids)],
            ["token_ids", "decoded"],
        )

    result = apply_per_slice(
        round_trip, text_column, "token_ids binary, decoded string"
    )
    return _with_token_count(
        df.withColumns({"token_ids": result["token_ids"], "decoded": result["decoded"]})
    )


@lru_cache(1)
def _load_tokenizer(definition: str) -> BpeTokenizer:
    return BpeTokenizer(definition)


def _token_to_bytes(token: str, has_byte_decoder: bool) -> bytes:
    is_byte_level = has_byte_decoder and all(char in _CHAR_TO_BYTE for char in token)
    return bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_batch(tokenizer: BpeTokenizer, packed_ids: pa.Array) -> pa.Array:
    return pa.array(
        [tokenizer.decode(ids.as_py() or b"") for ids in packed_ids], pa.string()
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("n_tokens", expr("length(token_ids) DIV 4"))
