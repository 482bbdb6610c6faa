"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is stored as a trie. On a mismatch, a failure link gives the node where greedy
matching resumes and the number of pieces emitted (popped), which avoids backtracking in the input.
See Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece tokenization" (2021).
"""

from __future__ import annotations

import json
import string
import unicodedata
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from routeflow.llm.arrays import N_CODE_POINTS, SPACE, RaggedArray, code_points
from routeflow.llm.batches import sanitized_text, with_arrow_columns
from routeflow.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    read_piece_model,
    tokenizer_path,
)
from routeflow.llm.tables import read_corpus_table

CONTINUATION_PREFIX = "##"

# Trie roots for word-initial and continuation pieces, and the dead state for unknown words.
_START, _INSIDE, _DEAD = 0, 1, -1
_ORDINARY, _BLANK, _PUNCTUATION = range(3)
# Below this many remaining words, vectorization is not worth its overhead.
_MIN_VECTORIZED_WORDS = 48


def read_word_pieces(path: str | Path) -> list[str]:
    """Read a vocabulary, with continuation pieces prefixed by ``##``.

    Accepts a text file with one piece per line, a WordPiece tokenizer ``.json``, or a
    SentencePiece ``.model``. For SentencePiece, pieces with a leading space are word-initial, the
    rest are continuations, and single characters are both.
    """
    path = Path(path)
    if path.suffix == ".json":
        model = json.loads(path.read_text("utf-8"))["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(f"{path} is not a WordPiece tokenizer")
        return list(model["vocab"])
    if path.suffix != ".model":
        return path.read_text("utf-8").split("\n")
    model = read_piece_model(path)
    pieces = [
        p
        for p, kind in zip(model.pieces, model.kinds, strict=True)
        if kind == PieceType.NORMAL
    ]
    word_pieces = [
        p[1:] if p.startswith(SPACE_MARK) else CONTINUATION_PREFIX + p for p in pieces
    ]
    return word_pieces + [piece for piece in pieces if len(piece) == 1]


class LongestMatchAutomaton:
    """A vocabulary trie with failure links and the number of pieces that each link pops."""

    def __init__(self, pieces: Iterable[str]):
        children, terminal_nodes = [{}, {}], set()
        for piece in filter(None, pieces):
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _INSIDE if is_continuation else _START
            for code in map(
                ord,
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece,
            ):
                if code == SPACE:
                    break
                node = children[node].setdefault(code, len(children))
                if node == len(children):
                    children.append({})
            else:
                terminal_nodes.add(node)

        links = [_DEAD] * len(children)
        pops = [0] * len(children)
        queue = [_START, _INSIDE]
        for parent in queue:
            for code, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = _INSIDE, 1
                    continue
                fallback, n_popped = links[parent], pops[parent]
                while fallback != _DEAD and code not in children[fallback]:
                    fallback, n_popped = links[fallback], n_popped + pops[fallback]
                if fallback != _DEAD:
                    links[node], pops[node] = children[fallback][code], n_popped

        # A space terminates each word. It can only be consumed after all pieces have been popped.
        children[_INSIDE][SPACE] = _START
        keys = [
            node * N_CODE_POINTS + code
            for node, outgoing in enumerate(children)
            for code in outgoing
        ]
        self._edges = pd.Index(keys)
        self._targets = np.array(
            [child for outgoing in children for child in outgoing.values()]
        )
        self._links = np.array(links)
        self._pops = np.array(pops)

    def count(self, words: RaggedArray) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if it cannot be tokenized."""
        codes = np.insert(words.values, words.bounds[1:], SPACE)
        counts = np.zeros(len(words), np.int64)
        word_ids = np.arange(len(words))
        offsets = words.bounds[:-1] + word_ids
        nodes = np.full(len(words), _START)
        popped = counts.copy()
        while len(word_ids) >= _MIN_VECTORIZED_WORDS:
            edges = self._edges.get_indexer(nodes * N_CODE_POINTS + codes[offsets])
            is_mismatch = edges < 0
            offsets = offsets + ~is_mismatch
            popped = popped + self._pops[nodes] * is_mismatch
            nodes = np.where(is_mismatch, self._links[nodes], self._targets[edges])
            finished = np.flatnonzero(nodes == _START)
            active = np.flatnonzero(nodes > _START)
            counts[word_ids[finished]] = popped[finished]
            word_ids = word_ids[active]
            offsets = offsets[active]
            nodes = nodes[active]
            popped = popped[active]
        for word_id, offset, node, n_popped in zip(
            word_ids, offsets, nodes, popped, strict=True
        ):
            counts[word_id] = self._finish(codes[offset:], node, n_popped)
        return counts

    def _finish(self, codes: np.ndarray, node: int, n_popped: int) -> int:
        for code in codes.data:
            while (key := node * N_CODE_POINTS + code) not in self._edges:
                node, n_popped = self._links[node], n_popped + self._pops[node]
                if node == _DEAD:
                    return 0
            if code == SPACE:
                break
            node = self._targets[self._edges.get_loc(key)]
        return n_popped


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` based on greedy WordPiece tokenization.

    Text is split on whitespace, and each punctuation mark counts as a separate word. Matching is
    case-sensitive, with no word length limit. A word that cannot be tokenized counts as one unknown
    token. Null or blank text has no words or tokens.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LongestMatchAutomaton(pieces))

    def count_batch(texts: pa.Array) -> tuple:
        words, bounds = _split_at_punctuation(texts)
        unique_words, inverse_indices = words.distinct_rows()
        counts = RaggedArray(
            automaton.value.count(unique_words)[inverse_indices], bounds
        )
        n_unknown = counts.sums(counts.values == 0)
        return counts.lengths, counts.sums(counts.values) + n_unknown, n_unknown

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_arrow_columns(docs, count_batch, schema, sanitized_text())


def _split_at_punctuation(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Split texts into words, returning each word's code points and each text's word offsets."""
    codes = code_points(texts, " ")
    classes = _character_classes().take(codes.values)
    is_word_start = np.ones(len(classes), bool)
    is_word_start[1:] = (classes[1:] | classes[:-1]) != _ORDINARY
    non_blank = codes.where(classes != _BLANK)
    starts = np.flatnonzero(is_word_start[classes != _BLANK])
    words = RaggedArray(non_blank.values, np.append(starts, len(non_blank.values)))
    return words, np.searchsorted(starts, non_blank.bounds)


@cache
def _character_classes() -> np.ndarray:
    by_category = {"Z": _BLANK, "P": _PUNCTUATION}
    categories = map(unicodedata.category, map(chr, range(N_CODE_POINTS)))
    classes = np.fromiter(
        (by_category.get(name[0], _ORDINARY) for name in categories), np.uint8
    )
    classes[list(string.punctuation.encode())] = _PUNCTUATION
    classes[[*string.whitespace.encode(), ord("\N{NEXT LINE}")]] = _BLANK
    return classes


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word and token counts per document, for sizing a training run."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(docs, read_word_pieces(tokenizer_path()))
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")
