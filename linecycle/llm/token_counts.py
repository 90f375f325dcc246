"""Exact token counting that skips byte-pair encoding (BPE) merges when the result is already known.

Most pre-tokens in ordinary text are vocabulary entries. That does not guarantee a single token, because an entry may
be unreachable through the merge rules. Each entry is therefore encoded once before the job runs. Entries that encode
to a single token are counted directly, and BPE runs only on the remaining pre-tokens.

Pre-tokenization takes several times longer than merging. For CLIP-compatible tokenizers it is vectorised with Arrow
over thousands of distinct words at a time, falling back to the tokenizer for words where the results might differ.
"""

import json
import os
import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.normalizers import ByteLevel

from linecycle.llm.batches import Fields, computed
from linecycle.llm.words import Words

# Matches a word and its leading whitespace. Splits only at a space or newline that follows a non-whitespace character.
_PIECE_PATTERN = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_PROBE_TEXT = "It's  one\n\ntext, \t with 12   gaps (and\r\nmore) . \n"
_REMEMBERED_PIECES = 500_000
_LONGEST_REMEMBERED = 64
# The pre-token cache is smaller than the piece cache to leave memory for Arrow's intermediate arrays.
_REMEMBERED_PRE_TOKENS = _REMEMBERED_PIECES // 3
_WORDS_AT_ONCE = 50_000

_CLIP_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class VerifiedVocabulary:
    """A tokenizer's JSON definition and the pre-tokens verified to encode to a single token."""

    definition: str
    whole_tokens: frozenset[str]


def load_verified_vocabulary(path: str | os.PathLike) -> VerifiedVocabulary:
    """Load a ``tokenizers`` JSON file and find the vocabulary entries that encode to a single token.

    Raises ``ValueError`` if token counts are not additive across words: the model is not plain BPE, tokens can span
    words, or added tokens are context-dependent.
    """
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model
    if not isinstance(model, BPE) or model.dropout or tokenizer.pre_tokenizer is None:
        raise ValueError(
            f"{path} is not a byte-pair encoding with a pre-tokenizer and without dropout"
        )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_normalizer = tokenizer.normalizer is not None
    if any(
        tok.lstrip
        or tok.rstrip
        or tok.single_word
        or (tok.normalized and has_normalizer)
        for tok in added_tokens
    ):
        raise ValueError(f"{path} has added tokens that depend on their surroundings")
    piecewise_tokens = [
        tok
        for piece in _PIECE_PATTERN.findall(_PROBE_TEXT)
        for tok in _pre_tokens(tokenizer, piece)
    ]
    if piecewise_tokens != _pre_tokens(tokenizer, _PROBE_TEXT):
        raise ValueError(f"{path} does not split texts before white space")

    entries = {
        entry.removesuffix(model.end_of_word_suffix or "")
        for entry in tokenizer.get_vocab(False)
    }
    return VerifiedVocabulary(
        definition,
        frozenset(entry for entry in entries if len(model.tokenize(entry)) == 1),
    )


def count_tokens(
    documents: DataFrame, vocabulary: VerifiedVocabulary, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each text, without a shuffle.

    No special tokens are added, and no padding or truncation is applied. A special token that appears in the text
    counts as one token. Null and empty texts count as zero. The vocabulary is serialised with the tasks, so executors
    don't need access to the tokenizer file.
    """
    cache = (
        _PreTokenCountCache(vocabulary)
        if _is_clip_compatible(vocabulary.definition)
        else _PieceCountCache(vocabulary)
    )
    return documents.withColumns(computed(cache.of_texts, "n_tokens bigint", text))


class _PieceCountCache(dict[str | bytes, int]):
    """A bounded per-task cache of token counts by text piece, computed on a cache miss."""

    def __init__(
        self, vocabulary: VerifiedVocabulary, max_size: int = _REMEMBERED_PIECES
    ) -> None:
        super().__init__()
        self._whole_tokens = vocabulary.whole_tokens
        self._limit = max_size
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_token = re.compile(self._added_pattern or "(?!)")

    def __missing__(self, piece: str) -> int:
        return self._remember(
            piece, sum(self._of_pre_tokens(_pre_tokens(self._tokenizer, piece)))
        )

    def of_texts(self, texts: pa.Array) -> Fields:
        return {"n_tokens": [self._of_text(text) for text in texts.to_pylist()]}

    def _of_text(self, text: str) -> int:
        parts = self._added_token.split(text)
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self.__getitem__, _PIECE_PATTERN.findall(part)))
                for part in parts
            )
        )

    def _of_pre_tokens(self, pre_tokens: Iterable[str]) -> list[int]:
        tokenize = self._tokenizer.model.tokenize
        return [
            1 if pre_token in self._whole_tokens else len(tokenize(pre_token))
            for pre_token in pre_tokens
        ]

    def _remember(self, key: str | bytes, count: int) -> int:
        if len(self) >= self._limit:
            self.clear()
        if len(key) <= _LONGEST_REMEMBERED:
            self[key] = count
        return count


class _PreTokenCountCache(_PieceCountCache):
    """A token count cache for CLIP-compatible tokenizers. Only words Arrow can't safely split use the tokenizer.

    Pre-tokens are cached under ``bytes`` keys to avoid collisions with the ``str`` pieces of those fallback words.
    """

    def __init__(self, vocabulary: VerifiedVocabulary) -> None:
        super().__init__(vocabulary, _REMEMBERED_PRE_TOKENS)
        self._byte_level = ByteLevel()
        self._proven_characters: set[str] = set()

    def of_texts(self, texts: pa.Array) -> Fields:
        words = Words.of(texts)
        counts = np.zeros(len(words.vocabulary), np.int64)
        for start in range(0, len(counts), _WORDS_AT_ONCE):
            batch_slice = slice(start, start + _WORDS_AT_ONCE)
            counts[batch_slice] = self._of_words(words.vocabulary[batch_slice])
        return {"n_tokens": words.totals(counts[words.ids])}

    def _of_words(self, words: pa.Array) -> np.ndarray:
        needs_fallback = self._irregular(words)
        counts = np.zeros(len(words), np.int64)
        counts[needs_fallback] = [
            self._of_text(word) for word in words.filter(needs_fallback).to_pylist()
        ]
        counts[~needs_fallback] = self._of_regular(words.filter(~needs_fallback))
        return counts

    def _of_regular(self, words: pa.Array) -> np.ndarray:
        pre_tokens = _clip_pre_tokenize(words)
        cache_keys = _as_bytes(pre_tokens.vocabulary)
        counts = np.fromiter(map(self.get, cache_keys, repeat(-1)), np.int64)
        cache_misses = cache_keys[counts < 0]
        new_counts = self._of_pre_tokens(map(self._spelling, cache_misses))
        counts[counts < 0] = [
            self._remember(pre_token, count)
            for pre_token, count in zip(cache_misses, new_counts)
        ]
        return pre_tokens.totals(counts[pre_tokens.ids])

    def _irregular(self, words: pa.Array) -> np.ndarray:
        """Flag words that contain an added token or an unverified character, or are not NFC-normalised.

        Visible ASCII characters need no verification.
        """
        needs_fallback = _matches_regex(words, "[^!-~]")
        candidates = words.filter(needs_fallback).to_numpy(zero_copy_only=False)
        self._prove(set("".join(candidates)))
        needs_fallback[needs_fallback.nonzero()] = [
            not (
                self._proven_characters.issuperset(word)
                and unicodedata.is_normalized("NFC", word)
            )
            for word in candidates
        ]
        if self._added_pattern:
            needs_fallback |= _matches_regex(words, self._added_pattern)
        return needs_fallback

    def _prove(self, chars: set[str]) -> None:
        """Record the characters that Arrow lowercases and splits like the tokenizer; their Unicode tables can differ."""
        unverified = [
            char for char in chars - self._proven_characters if char.isprintable()
        ]
        if not unverified:
            return
        probes = [f"!{char}!a{char}a{char}" for char in unverified]
        pre_tokens = _clip_pre_tokenize(pa.array(probes, pa.string()))
        arrow_results = np.split(
            _as_bytes(pre_tokens.vocabulary)[pre_tokens.ids], pre_tokens.bounds[1:-1]
        )
        for char, probe, arrow_pre_tokens in zip(unverified, probes, arrow_results):
            if list(map(self._spelling, arrow_pre_tokens)) == _pre_tokens(
                self._tokenizer, probe
            ):
                self._proven_characters.add(char)

    def _spelling(self, pre_token: bytes) -> str:
        """Convert a pre-token to the vocabulary's byte-level form (one character per byte, ASCII letters unchanged)."""
        return (
            pre_token.decode()
            if pre_token.isalpha()
            else self._byte_level.normalize_str(pre_token.decode())
        )


def _is_clip_compatible(definition: str) -> bool:
    """Check that a tokenizer uses CLIP's normalisers and pre-tokenizers and has no added token that spans words."""
    config = json.loads(definition)
    return (
        (config.get("normalizer") or {}).get("normalizers") == _CLIP_NORMALIZERS
        and config["pre_tokenizer"].get("pretokenizers") == _CLIP_PRE_TOKENIZERS
        and not any(
            re.search(r"\s", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _clip_pre_tokenize(words: pa.Array) -> Words:
    """Lowercase each word and split it into CLIP pre-tokens. Words with only ASCII letters need no splitting."""
    lowercased = pc.utf8_lower(words)
    needs_split = pc.invert(pc.ascii_is_alpha(lowercased))
    delimited = pc.replace_substring_regex(
        lowercased.filter(needs_split), _CLIP_PRE_TOKEN_PATTERN, r"\0 "
    )
    return Words.of(pc.replace_with_mask(lowercased, needs_split, delimited))


def _matches_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    normalizer = tokenizer.normalizer
    normalised = text if normalizer is None else normalizer.normalize_str(text)
    return [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
    ]
