"""Batch-encode documents with a `tokenizers` tokenizer file, several times faster than one text at a time.

Some tokenizers never merge a word with the space or punctuation that follows it. If the tokenizer definition guarantees
this, texts are split at those boundaries, each distinct word is encoded once, and the ids are gathered with vectorized
operations. Other tokenizers receive whole texts. Either way, the result matches encoding each text whole without
special tokens. Special token strings inside a text are treated as ordinary text.
"""

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm.ragged import (
    binary_column,
    sizes_to_bounds,
    parent_indices,
    run_start_mask,
)
from fitloom.llm.texts import Texts

ENCODE_BYTES = 3 << 20

# An encoder stops caching new words at this size, by which point the common ones are already cached.
CACHE_BYTES = 48 << 20

# Normalizer steps and pre-tokenizers known to process the two sides of every split point independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = (
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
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
)

# Latin, Greek and Cyrillic letters. No Unicode normalization form composes two of them.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


@dataclass(frozen=True)
class Tokens:
    """Encoded texts. Text `i` is `ids[bounds[i]:bounds[i + 1]]`. Each row of `spans` is a half-open character range."""

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, eos_id: int) -> "Tokens":
        """Return the token ids with `eos_id` appended to each text."""
        return Tokens(
            np.insert(self.ids, self.bounds[1:], eos_id),
            self.bounds + np.arange(len(self.bounds)),
        )


class Encoder:
    """A tokenizer with a per-word token cache. If `memory_bytes` is 0, texts are encoded whole."""

    def __init__(
        self, definition: str, with_spans: bool = False, memory_bytes: int = CACHE_BYTES
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._with_spans = with_spans
        self._memory_bytes = memory_bytes
        self._words = self._tokens = pa.array([], pa.binary())
        self._may_cut = memory_bytes > 0 and _supports_wordwise_encoding(
            json.loads(definition)
        )
        self._spelling = (
            self._learn_spelling() if self._may_cut and not with_spans else {}
        )
        self._plain_word = re.compile(
            f" [a{''.join(map(chr, self._spelling)).strip()}]+"
        )

    def encode(self, texts: Texts) -> Tokens:
        """Tokenize each text. The input must be valid UTF-8."""
        word_bounds = (
            _word_cuts(texts)
            if self._may_cut
            else texts.bounds[run_start_mask(texts.bounds)]
        )
        words = binary_column(texts.data, word_bounds).dictionary_encode()
        packed_tokens = Texts.of(self._look_up(words.dictionary).take(words.indices))
        n_fields = 3 if self._with_spans else 1
        table = packed_tokens.data.view(np.uint32).reshape(-1, n_fields)
        first_words = np.searchsorted(word_bounds, texts.bounds)
        bounds = packed_tokens.bounds[first_words] // (4 * n_fields)
        if not self._with_spans:
            return Tokens(table[:, 0], bounds)
        char_counts = (
            pc.utf8_length(words.dictionary.view(pa.string()))
            .take(words.indices)
            .to_numpy()
        )
        char_offsets = sizes_to_bounds(char_counts)
        word_starts = (
            char_offsets[:-1]
            - char_offsets[first_words][parent_indices(np.diff(first_words))]
        )
        span_offsets = np.repeat(
            word_starts.astype(np.uint32), packed_tokens.sizes // (4 * n_fields)
        )
        return Tokens(table[:, 0], bounds, table[:, 1:] + span_offsets[:, None])

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed tokens of distinct words, encoding cache misses and caching them if they fit."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(match_indices >= 0)
        take_indices = np.full(len(words), -1)
        take_indices[match_indices[cache_hits]] = np.arange(len(cache_hits))
        is_miss = take_indices < 0
        take_indices[is_miss] = np.arange(len(cache_hits), len(words))
        new_words = words.filter(is_miss)
        new_tokens = self._encode_each(new_words)
        tokens = pa.concat_arrays([self._tokens.take(cache_hits), new_tokens]).take(
            take_indices
        )
        if (
            sum(
                part.nbytes
                for part in (self._words, self._tokens, new_words, new_tokens)
            )
            <= self._memory_bytes
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._tokens = pa.concat_arrays([self._tokens, new_tokens])
        return tokens

    def _encode_each(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each word as packed token ids, with each id followed by its span if spans are enabled."""
        model = self._tokenizer.model
        values = array("I")
        bounds = [0]
        for word in words.view(pa.string()).to_numpy(zero_copy_only=False):
            if self._spelling and self._plain_word.fullmatch(word):
                values.extend(
                    [
                        token.id
                        for token in model.tokenize(word.translate(self._spelling))
                    ]
                )
            else:
                encoded = self._tokenizer.encode(word, add_special_tokens=False)
                values.extend(
                    chain(*zip(encoded.ids, *zip(*encoded.offsets)))
                    if self._with_spans
                    else encoded.ids
                )
            bounds.append(len(values))
        return binary_column(np.array(values, np.uint32), np.array(bounds))

    def _learn_spelling(self) -> dict[int, str]:
        """Map a leading space, and each letter that never splits a word, to its normalized, pre-tokenized form.

        Words made of these letters can be passed directly to the model, which takes a third of the time.
        """
        tokenizer = self._tokenizer

        def probe(word: str, pattern: str) -> str | None:
            normalized = (
                tokenizer.normalizer.normalize_str(word)
                if tokenizer.normalizer
                else word
            )
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            return (
                match[1]
                if len(parts) == 1 and (match := re.fullmatch(pattern, parts[0][0]))
                else None
            )

        if (space := probe(" a", "(.*)a")) is None:
            return {}
        letters = {
            ord(letter): probe(f" {letter}a{letter}", rf"{re.escape(space)}(.+)a\1")
            for letter in _LETTERS
        }
        return {ord(" "): space} | {
            code: replacement for code, replacement in letters.items() if replacement
        }


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_file: str,
    with_spans: bool = False,
    memory_bytes: int = CACHE_BYTES,
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a getter that lazily creates one encoder per worker process."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers keep broadcast values between tasks, so storing the encoder there also preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], with_spans, memory_bytes
            )
        return broadcast.value["encoder"]

    return get_encoder


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    return F.make_valid_utf8(text)


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether every tokenizer step is known to give the same tokens word by word as on the whole text."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    return (
        all(token["special"] for token in definition.get("added_tokens", []))
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _WORDWISE_PRE_TOKENIZERS
        and not definition.get("post_processor")
        and not definition["model"].get("dropout")
    )


def _word_cuts(texts: Texts) -> np.ndarray:
    """Return split offsets: text bounds, spaces or newlines after a visible character, and `.` or `,` after a-z."""
    data = np.pad(texts.data, (2, 1))
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    # Every non-ASCII whitespace character has one of these as the second-to-last byte of its UTF-8 encoding.
    may_be_space = (prev2 == 0xC2) | (prev2 == 0x9A) | (prev2 == 0x80) | (prev2 == 0x81)
    after_visible = (prev > ord(" ")) & ~((prev > 0x7F) & may_be_space)
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
