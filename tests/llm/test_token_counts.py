import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from routeflow.llm.arrays import code_points
from routeflow.llm.piece_model import tokenizer_path
from routeflow.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    document_token_counts,
    read_word_pieces,
)
from tests.llm.support import (
    collect_by_doc_id,
    check_operator_on_edge_cases,
    read_sample_rows,
)


def greedy_token_count(word, vocab):
    n_tokens = 0
    while word:
        prefix = "##" * bool(n_tokens)
        match_lengths = [
            length
            for length in range(1, len(word) + 1)
            if prefix + word[:length] in vocab
        ]
        if not match_lengths:
            return 0
        word, n_tokens = word[max(match_lengths) :], n_tokens + 1
    return n_tokens


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.from_regex("(##)?[abé]{1,4}", fullmatch=True), max_size=25),
    st.sampled_from([set(), {"a", "b", "##a", "##b"}]),
    st.lists(st.text("aabbé", min_size=1, max_size=12), min_size=1, max_size=8),
    st.sampled_from([1, 20, 100]),
)
def test_automaton_counts_match_greedy_reference(vocab, letters, words, n_repeats):
    counts = LongestMatchAutomaton(vocab | letters).count(
        code_points(pa.array(words * n_repeats))
    )
    assert (
        counts.tolist()
        == [greedy_token_count(word, vocab | letters) for word in words] * n_repeats
    )


def test_sample_counts_match_tokenizers_library(spark, sample_tables):
    vocab = dict.fromkeys(["[UNK]", *read_word_pieces(tokenizer_path())])
    token_to_id = {token: token_id for token_id, token in enumerate(vocab)}
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    rows_by_id = collect_by_doc_id(document_token_counts(spark, sample_tables))
    for doc in read_sample_rows(sample_tables, "documents"):
        encoded = tokenizer.encode(doc["text"])
        expected = (
            doc["doc_id"],
            len(set(encoded.word_ids)),
            len(encoded),
            encoded.ids.count(0),
        )
        assert tuple(rows_by_id.pop(doc["doc_id"]).values()) == expected
    assert not rows_by_id


def test_handles_edge_case_rows(spark):
    vocab = ["x", "z", "##zz", "##z", "1", "##2"]
    rows = check_operator_on_edge_cases(spark, lambda docs: count_tokens(docs, vocab))
    counts = [(row["n_words"], row["n_tokens"], row["n_unknown"]) for row in rows]
    assert counts[:7] == [(0, 0, 0)] * 3 + [
        (1, 1, 0),
        (4, 5, 3),
        (8, 8, 8),
        (1, 15_001, 0),
    ]


def test_reads_vocab_from_text_and_tokenizer_json_files(tmp_path):
    (tmp_path / "list.txt").write_text("a\n##b")
    model = {"continuing_subword_prefix": "##", "vocab": {"a": 0, "##b": 1}}
    (tmp_path / "whole.json").write_text(json.dumps({"model": model}))
    assert [read_word_pieces(path) for path in tmp_path.iterdir()] == [["a", "##b"]] * 2
    with pytest.raises(ValueError, match="not a WordPiece"):
        read_word_pieces(tokenizer_path("byte_bpe_50k.json"))
