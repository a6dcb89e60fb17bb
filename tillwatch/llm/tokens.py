"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwatch.llm.batches import flatten_bytes, slice_batches
from tillwatch.llm.words import ASCII_WHITESPACE, split_at_byte_pairs

ID_TYPE = np.dtype("<u4")

# A tokenizer with exactly this configuration lowercases text and encodes each run of letters independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_CACHEABLE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_SPECIAL_TOKENS = {"<|startoftext|>", "<|endoftext|>"}

_WORD_CACHE_SIZE = 340_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 4096


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


class TextEncoder:
    """A tokenizer that is broadcast to the executors, so they do not need a copy of the vocabulary file.

    The only special token added is ``end_id``, after each text. If the tokenizer encodes words independently, each
    worker keeps a bounded cache of token ids per word, which produces the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        with open(path, encoding="utf-8") as file:
            # Workers reuse a broadcast value across tasks, so the encoder cached in it is reused too.
            self._shared = spark.sparkContext.broadcast({"definition": file.read()})
        self._end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield doc ids, flattened token ids and row offsets for each small batch of ``doc_id`` and ``text`` rows."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        for batch in slice_batches(batches, "text"):
            ids, offsets = state["encoder"].encode(batch["text"])
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], self._end_id
            ), offsets + np.arange(len(offsets))


class _Encoder:
    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = (
            all(config[name] == value for name, value in _WORD_CACHEABLE_CONFIG.items())
            and {token["content"] for token in config["added_tokens"]}
            <= _SPECIAL_TOKENS
            and not config["model"].get("dropout")
        )
        self._known: dict[bytes, bytes] = {}
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[:, ord(" ")] = True
        self._cuts[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            data, offsets = flatten_bytes(texts)
            words = split_at_byte_pairs(
                _normalise_text_bytes(data), offsets, self._cuts
            )
            data, offsets = words.spelled_as(
                self._ids_of(words.distinct.to_numpy(zero_copy_only=False).tolist())
            )
        else:
            data, offsets = flatten_bytes(
                pa.array(self._encode_each(texts.to_pylist()), pa.large_binary())
            )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        encoded = list(map(self._known.get, words))
        cache_misses = (index for index, ids in enumerate(encoded) if ids is None)
        while indices := list(islice(cache_misses, _WORDS_PER_CALL)):
            if len(self._known) > _WORD_CACHE_SIZE:
                # Frequent words tend to be cached first, so evict the newest entries.
                self._known = dict(
                    islice(self._known.items(), _WORD_CACHE_SIZE * 3 // 4)
                )
            uncached_words = [
                words[index].decode(errors="replace") for index in indices
            ]
            for index, ids in zip(indices, self._encode_each(uncached_words)):
                encoded[index] = ids
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[index]] = ids
        return pa.array(encoded, pa.large_binary())

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _normalise_text_bytes(data: np.ndarray) -> np.ndarray:
    """Replace ASCII whitespace with spaces and lowercase word-initial capitals, so equivalent words share a cache key."""
    whitespace_table = bytes.maketrans(ASCII_WHITESPACE, b" " * len(ASCII_WHITESPACE))
    data = np.frombuffer(bytearray(data).translate(whitespace_table), np.uint8)
    inner_bytes = data[1:-1]
    upper_positions = (
        np.flatnonzero((inner_bytes >= ord("A")) & (inner_bytes <= ord("Z"))) + 1
    )
    # A combining mark may compose with the lowercase letter but not the uppercase one, so the next byte must be ASCII.
    data[
        upper_positions[
            (data[upper_positions - 1] == ord(" ")) & (data[upper_positions + 1] < 0x80)
        ]
    ] |= 0x20
    return data
