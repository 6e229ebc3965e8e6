"""Byte-level BPE tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from macroloom.llm.arrays import Ragged, lengths_to_offsets
from macroloom.llm.words import SPACE, WordCache

# Balances the tokenizer's fixed overhead per call against its higher per-word cost on long inputs.
_WORDS_PER_CALL = 128

# Lookup table of possible whitespace characters, indexed by their last two UTF-8 bytes.
# There is no whitespace above U+3000.
_MAYBE_WHITESPACE = np.zeros((256, 256), bool)
_MAYBE_WHITESPACE[:, : SPACE + 1] = True
for _wide_space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _MAYBE_WHITESPACE[tuple(_wide_space.encode()[-2:])] = True


class ByteBpe:
    """Byte-level BPE tokenizer with a cache, so each distinct word is encoded once per task.

    Produces the same ids as ``tokenizers`` with ``add_special_tokens=False``. A token never spans a
    non-whitespace character and the space after it, so text can safely be split there. The file is
    read at construction time and its contents are serialized with this object.
    """

    def __init__(self, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        _validate_byte_level_tokenizer(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null texts produce empty rows."""
        text_bytes = Ragged.of_bytes(texts)
        space_positions = np.flatnonzero(text_bytes.values == SPACE)
        return self._cache.encode(
            text_bytes,
            space_positions[_is_split_point(text_bytes.values, space_positions)],
        )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Concatenate words at safe split points, encode, and regroup the ids by byte offset."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        starts = words.offsets[:-1]
        is_input_start = ~_is_split_point(words.values, starts)
        is_input_start[::_WORDS_PER_CALL] = True
        data = words.values.tobytes()
        bounds = [*starts[is_input_start].tolist(), len(data)]
        inputs = [data[start:end].decode() for start, end in pairwise(bounds)]
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )


def _is_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    may_follow_whitespace = _MAYBE_WHITESPACE[
        data.take(positions - 2, mode="clip"), data.take(positions - 1, mode="clip")
    ]
    return (data[positions] == SPACE) & ~may_follow_whitespace


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without normalizer or prefix, is supported"
        )
