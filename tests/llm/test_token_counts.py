"""Tests that token counts match the tokenizers library for arbitrary text."""

import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    conflicting_columns,
    documents,
    table,
)
from tests.support import collect_rows
from thumbtrace.llm.byte_level import single_word_symbols, split_fragments
from thumbtrace.llm.token_counts import count_merges, count_tokens

TEXT_FRAGMENTS = [*" \n\t\r.,'!aZ7éßΩ中\x1c\x85\xa0\u1680\u2003\u2028\u3000\U0001f642"]
TEXT_FRAGMENTS += ["  ", "'s", "'ll", "the", "<|endoftext|>", "<|"]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join)
)
def test_split_fragments_preserves_tokenization(encode, text):
    fragments = split_fragments(pa.array(["before é", text, " after"]))
    text_fragments = fragments.distinct[
        fragments.codes[fragments.bounds[1] : fragments.bounds[2]]
    ]
    assert [
        token for fragment in text_fragments for token in encode(fragment.decode())
    ] == encode(text)


def test_single_word_symbols_matches_pre_tokenizer_for_all_unicode_letters():
    letters = " " + "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert [
        word for word, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(letters)
    ] == [single_word_symbols(letters)]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("", {}) == 0


def test_edge_case_token_counts_match_reference_tokenizer(
    spark, tokenizer_file, encode
):
    generator = TextGenerator(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(generator.choices(TEXT_FRAGMENTS, k=40)) for _ in range(500)
    ]
    rows = collect_rows(
        count_tokens(
            documents(spark, texts, **conflicting_columns(len(texts), "n_tokens")),
            tokenizer_file,
        )
    )
    assert {
        row["doc_id"]: (row["n_bytes"], row["n_tokens"], row["a.b"]) for row in rows
    } == {
        doc_id: (len((text or "").encode()), len(encode(text)), "extra")
        for doc_id, text in enumerate(texts)
    }


def test_counts_duplicate_and_null_id_rows_and_handles_empty_input(
    spark, tokenizer_file
):
    docs_df = table(spark, doc_id=[1, 1, None], text=["a b"] * 3)
    assert [
        row.n_tokens for row in count_tokens(docs_df, tokenizer_file).collect()
    ] == [2, 2, 2]
    assert not count_tokens(documents(spark, []), tokenizer_file).collect()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
