"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lintel.errors import ConfigurationError
from lintel.llm.arrays import pack_binary, unpack_binary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_CACHE_BYTES = 24 * 1024 * 1024
_CHUNKS_PER_CALL = 256


class TokenizerSpec:
    """A tokenizer definition, read on the driver so that executors do not need the file."""

    def __init__(self, path: str | None = None):
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("name a tokenizer file, or set TOKENIZER_DIR")
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        config = json.loads(file.read_bytes()) | {"truncation": None, "padding": None}
        self.definition = json.dumps(config)
        self.size = max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        self.token_bytes = (
            _token_bytes(config, self.size) if _is_byte_level(config) else None
        )


class CachingEncoder:
    """Produces the same ids as the tokenizer, caching them per word for byte-level tokenizers.

    These never merge across a word boundary, so texts are split there, and Arrow deduplicates the
    chunks and concatenates their ids. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, spec: TokenizerSpec, id_type: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(spec.definition)
        self._token_bytes = spec.token_bytes
        self._id_type = np.dtype(id_type)
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat array of token ids and each text's offsets into it."""
        if self._token_bytes is None:
            return self._ask(texts)
        data, offsets = unpack_binary(texts)
        boundaries = _word_boundary_mask(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        ids, id_offsets = unpack_binary(
            self._look_up(pack_binary(data, boundaries)), self._id_type
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk, tokenizing only cache misses."""
        # Dictionary encoding preserves first-occurrence order, so cached chunks keep their indices.
        # The earliest entries tend to be the most frequent, so only that prefix is worth rehashing.
        is_cache_full = self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES
        num_cached = 0 if is_cache_full else min(len(self._known), len(chunks) // 4)
        dict_array = pa.concat_arrays(
            [self._known[:num_cached], chunks]
        ).dictionary_encode()
        new_ids = self._ask_together(dict_array.dictionary[num_cached:])
        self._known = dict_array.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids[:num_cached], new_ids])
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(dict_array.indices[num_cached:])

    def _ask_together(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks in batches joined at word boundaries, then split ids by byte offset."""
        data, offsets = unpack_binary(chunks)
        is_batch_boundary = ~_word_boundary_mask(data)[offsets]
        is_batch_boundary[::_CHUNKS_PER_CALL] = True
        ids, _ = self._ask(pack_binary(data, offsets[is_batch_boundary]))
        token_end_offsets = np.cumsum(self._token_bytes[ids])
        return pack_binary(
            ids, np.searchsorted(token_end_offsets, offsets, side="right")
        )

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text.decode()], add_special_tokens=False)
            for text in _to_bytes_list(texts)
        )
        id_arrays = [
            np.array(encoding.ids, self._id_type)
            for encoding in chain.from_iterable(encodings)
        ]
        id_arrays.insert(0, np.empty(0, self._id_type))
        return np.concatenate(id_arrays), np.cumsum([len(ids) for ids in id_arrays])


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 text at which a byte-level tokenizer always splits.

    It splits before a space or newline that follows a non-whitespace character, and between an
    ASCII letter and a period or comma.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    # All non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    mask[2:-1] &= data[:-2] != 0xC2
    mask[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    mask[1:-1] |= is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    return mask


def _is_byte_level(config: dict) -> bool:
    """Check that the tokenizer is a lossless byte-level BPE with standard pre-tokenization."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and all(map(_is_simple_added_token, config.get("added_tokens", [])))
    )


def _is_simple_added_token(added_token: dict) -> bool:
    inner_boundaries = _word_boundary_mask(
        np.frombuffer(added_token["content"].encode(), np.uint8)
    )
    options = [added_token[name] for name in ("lstrip", "rstrip", "single_word")]
    return not (any(options) or inner_boundaries.any())


def _token_bytes(config: dict, vocab_size: int) -> np.ndarray:
    lengths = np.zeros(vocab_size, np.int32)
    for token, token_id in config["model"]["vocab"].items():
        lengths[token_id] = len(token)
    for token in config.get("added_tokens", []):
        lengths[token["id"]] = len(token["content"].encode())
    return lengths
