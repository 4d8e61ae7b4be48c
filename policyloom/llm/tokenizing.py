"""Batch tokenization that encodes each distinct word only once per batch."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from policyloom.llm.words import (
    buffers_to_array,
    lengths_to_offsets,
    concat_ranges,
    strings_to_buffers,
)

ID_TYPE = np.dtype("<u4")

# Byte-level pre-tokenization pattern, valid only for text without consecutive whitespace.
# Handling that case needs a lookahead, which forces the whole pattern onto a much slower regex engine.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
)
# Latin and Cyrillic letters and common punctuation except "<". These classify the same in all Unicode versions.
_PLAIN_CHARS = "!-;=-~¡-ɏЀ-џ‐-‧"
# A short word of those characters with leading but no trailing whitespace, which makes it safe to concatenate.
_PLAIN_WORD_PATTERN = f"^[ \n][{_PLAIN_CHARS}](?:[ \n]?[{_PLAIN_CHARS}]){{0,62}}$"


class BatchEncoder:
    """Batch encoder whose output matches the `tokenizers` library with add_special_tokens=False.

    If the tokenizer is compatible, plain words are encoded several times faster by tiktoken with the same vocabulary.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _can_split_at_words(self._tokenizer)
        ranks = (
            _merge_ranks(json.loads(self._tokenizer.to_str())) if self._by_word else {}
        )
        self._by_rank = _RankEncoder(ranks) if ranks else None

    def __reduce__(self) -> tuple:
        return BatchEncoder, (self._tokenizer.to_str(),)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = strings_to_buffers(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets) if self._by_word else text_offsets
        )
        words = buffers_to_array(data, boundaries).dictionary_encode()
        encoded = self._ids_of(words.dictionary)
        codes = words.indices.to_numpy()
        starts = encoded.offsets.to_numpy()
        lengths = np.diff(starts)[codes]
        ids = encoded.values.to_numpy().astype(ID_TYPE, copy=False)[
            concat_ranges(starts[codes], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if not self._by_rank:
            return self._by_tokenizer(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._by_tokenizer(words.filter(~is_plain)),
            self._by_rank.encode(words.filter(is_plain)),
        ]
        indices = (
            np.where(is_plain, len(parts[0]) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _by_tokenizer(self, words: pa.Array) -> pa.ListArray:
        encoded = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.uint32()))


class _RankEncoder:
    """Encodes concatenated plain words in one tiktoken call, then splits the ids per word using token byte lengths."""

    def __init__(self, ranks: dict[bytes, int]):
        # Placeholder that no plain word contains. Without special tokens, tiktoken matches "" at every byte.
        special_tokens = {"<end>": max(ranks.values()) + 1}
        self._encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, words: pa.Array) -> pa.ListArray:
        data, word_offsets = strings_to_buffers(words)
        ids = self._encoding.encode_to_numpy(data.tobytes().decode())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(word_offsets), ids
        )


def _merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids. Return an empty dict unless the tokenizer is standard BPE with ids in merge order."""
    model = config["model"]
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or model["continuing_subword_prefix"]
        or model["end_of_word_suffix"]
    ):
        return {}
    merged = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    plain_matches = (
        re.fullmatch(f"[{_PLAIN_CHARS}]+", token["content"])
        for token in config["added_tokens"]
    )
    if ids != sorted(set(ids)) or any(plain_matches):
        return {}
    # The byte-level alphabet maps printable bytes to themselves and the rest to consecutive code points from U+0100.
    alphabet = ByteLevel.alphabet()
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(map(ord, alphabet))), start=0x100)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged
    }


def _can_split_at_words(tokenizer: Tokenizer) -> bool:
    """Check that splitting at word boundaries preserves token ids, as with standard byte-level pre-tokenization."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or {" ", "\n"} & set(token.content)
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed token boundaries: a space or newline after a visible ASCII character, or a space before one."""
    is_visible = (data > 32) & (data < 127)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (is_space | (data == ord("\n")))[1:] & is_visible[:-1]
    return np.flatnonzero(is_boundary)
