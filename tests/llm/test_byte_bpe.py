"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import byte_bpe

CODEC = byte_bpe.codec(byte_bpe.read_ranks())
LIBRARY = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=CODEC.ranks, special_tokens={})
PIECES = st.sampled_from([" ", "  ", "\n", " \n", "\t", "a", "aa", "the", " the", "'s", "é", "中", "🙂", "12", "!!", "<|endoftext|>", "\x1f", "\u3000"])


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.lists(PIECES, max_size=40).map("".join)))
def test_ids_equal_the_library_and_decode_back(text):
    ids = CODEC.encode(text)
    assert ids == LIBRARY.encode_ordinary(text)
    assert "".join(CODEC.decode([[i] for i in ids])) == text


@pytest.mark.parametrize("limit", [10, 100_000])
def test_forgetting_changes_nothing(limit):
    text = "Words and more words, with numbers 123 and a word again. " * 20
    assert byte_bpe.ByteBpe(CODEC.ranks, limit).encode(text) == LIBRARY.encode_ordinary(text)


def test_texts_together_equal_texts_alone():
    texts = ["a word, a word", "", "two  spaces and a word", "a word\nof another text", "x" * 100]
    assert [ids.tolist() for ids in CODEC.ids(texts)] == [LIBRARY.encode_ordinary(text) for text in texts]
    assert CODEC.ids([]) == []


def test_new_words_need_few_new_moves():
    # Words made up from common syllables: what no longer matters must not keep states apart (6,559 moves if it does).
    syllables, chosen = ["en", "tion", "der", "a", "s", "ing", "th", "o", "que"], random.Random(1)
    codec = byte_bpe.ByteBpe(CODEC.ranks)
    for _ in range(4000):
        codec.encode_piece("".join(chosen.choices(syllables, k=4)).encode())
    assert len(codec.moves) < 5000


def test_odd_documents_round_trip(odd_docs, no_docs):
    tokens = byte_bpe.encode_documents(odd_docs)
    back = byte_bpe.decode_documents(tokens).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(r.doc_id), r.text or "") for r in odd_docs.collect())
    assert byte_bpe.encode_documents(no_docs).count() == 0
