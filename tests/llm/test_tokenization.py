from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import normalizers, pre_tokenizers, processors

from fitloom.llm import tokenization
from fitloom.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from fitloom.llm.texts import Texts
from fitloom.llm.tokenization import Encoder
from tests.llm.corpus import reference_tokenizer

# Synthetic fragments covering whitespace variants, contractions, combining marks and a special token literal.
EDGE_CASE_STRINGS = [
    *" \n\t\r\x00\x0b\x1c\x1f\x7f\x85\xa0\u1680\u2000\u200a\u2028\u202f\u205f\u3000\u200b\u0301.,'!aZ9éΣİ世🙂",
    *["  ", "'s", "'ll", "the", " word", "...", "<|endoftext|>"],
]
WORDS = st.lists(st.text(st.characters(max_codepoint=0x500, categories=["L"]))).map(
    " ".join
)
TEXTS = st.lists(
    st.none()
    | st.text()
    | WORDS
    | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
    min_size=1,
)


@cache
def both(name: str, with_spans: bool, memory_bytes: int):
    tokenizer = reference_tokenizer(name)
    return tokenizer, Encoder(tokenizer.to_str(), with_spans, memory_bytes)


def assert_same_tokens(tokenizer, encoder, texts):
    tokens = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    for text, (start, end) in zip(texts, pairwise(tokens.bounds), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids
        assert (
            tokens.spans is None
            or list(map(tuple, tokens.spans[start:end].tolist())) == expected.offsets
        )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@pytest.mark.parametrize(
    "with_spans, memory_bytes", [(False, 1 << 20), (True, 1 << 20), (False, 200)]
)
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(
    name, with_spans, memory_bytes, texts
):
    assert_same_tokens(*both(name, with_spans, memory_bytes), texts)


@pytest.mark.parametrize(
    "options",
    [{"add_prefix_space": True}, {"add_prefix_space": False, "use_regex": False}],
)
def test_unsplittable_tokenizer_falls_back_to_full_text_encoding(options):
    tokenizer = reference_tokenizer(BYTE_VOCABULARY)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(**options)

    assert_same_tokens(
        tokenizer,
        Encoder(tokenizer.to_str(), True),
        ["One, two.\nThree", "", None, "four five"],
    )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@pytest.mark.parametrize("change", ["added tokens", "normaliser", "post-processor"])
def test_steps_that_may_cross_word_boundaries_fall_back_to_full_text_encoding(
    name, change
):
    tokenizer = reference_tokenizer(name)
    if change == "added tokens":
        tokenizer.add_tokens(["New York", "node.js"])
    elif change == "normaliser":
        tokenizer.normalizer = normalizers.Replace("New York", "NYC")
    else:
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=True)

    for with_spans in (False, True):
        assert_same_tokens(
            tokenizer,
            Encoder(tokenizer.to_str(), with_spans),
            ["in New York use node.js", None],
        )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@pytest.mark.parametrize(("memory_bytes", "cuts"), [(1 << 20, 1), (0, 0)])
def test_default_tokenizers_split_words_unless_cache_is_disabled(
    monkeypatch, name, memory_bytes, cuts
):
    calls = []
    original_word_cuts = tokenization._word_cuts
    monkeypatch.setattr(
        tokenization,
        "_word_cuts",
        lambda texts: calls.append(1) or original_word_cuts(texts),
    )

    assert_same_tokens(*both(name, True, memory_bytes), ["one two", ""])
    assert len(calls) == cuts
