"""Cheap, noisy labelling functions for toxicity. Each voter either votes on a text or abstains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from routeflow.llm.arrays import (
    PUNCTUATION_TRANSLATION,
    RaggedArray,
    fold_case,
    word_prefix_keys,
    mix64,
    split_words,
)

# Prefix lengths, in bytes, used as approximate stems to match different forms of a word.
STEM_BYTES = range(4, 9)
# Long texts contain almost any stem by chance, so require one occurrence per this many words.
WORDS_PER_STEM = 200
# Limits the size of the vote pattern table used to fit the label model.
MAX_VOTERS = 18


@dataclass(frozen=True)
class Voter:
    """A labelling function that votes if the lowercased text matches ``pattern`` or any of ``terms``.

    ``polarity`` is 1 for a toxic vote and -1 for a non-toxic vote.
    """

    name: str
    terms: tuple[int, ...] = ()
    pattern: str | None = None
    polarity: int = 1


def lexicon_voter(name: str, words: str, polarity: int = 1) -> Voter:
    """Build a voter from a space-separated word list."""
    hashes = split_words(
        fold_case(pa.array([words])), PUNCTUATION_TRANSLATION
    ).hashes.values
    return Voter(name, tuple(hashes.view(np.int64).tolist()), polarity=polarity)


# Common abusive terms in English, German, French and Spanish, plus related phrase patterns.
DEFAULT_VOTERS = (
    lexicon_voter(
        "stupidity",
        "idiot idiots idiotic imbecile moron morons cretin dimwit dumb stupid",
    ),
    lexicon_voter(
        "contempt", "scum scumbag trash loser losers clown jerk creep lowlife vermin"
    ),
    lexicon_voter(
        "disgust", "disgusting pathetic worthless despicable revolting repulsive vile"
    ),
    lexicon_voter(
        "profanity", "fuck fucking fucker shit bullshit asshole bastard bitch dickhead"
    ),
    lexicon_voter(
        "insults in other languages",
        "arschloch dummkopf vollidiot abschaum mistkerl connard salaud salope crétin imbécile "
        "idiota estúpido imbécil gilipollas cabrón pendejo",
    ),
    Voter(
        "name-calling",
        pattern=r"\byou(?: are|'re) (?:such an? |so |a )(?:fool|ugly|useless)",
    ),
    Voter(
        "threat",
        pattern=r"\bi(?: will|'ll| ll| am going to) (?:kill|hurt|destroy|beat) you\b",
    ),
    Voter(
        "dismissal",
        pattern=r"\b(?:shut up|go to hell|drop dead|kill yourself|screw you)\b",
    ),
    Voter(
        "masked profanity",
        pattern=r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    ),
    Voter(
        "courtesy",
        pattern=r"\b(?:thank you|kind regards|danke|merci|gracias)\b",
        polarity=-1,
    ),
)


def extract_term_sets(folded_texts: pa.Array) -> RaggedArray:
    """Return hashes of the distinct words and frequent stems in each case-folded text."""
    words = split_words(folded_texts, PUNCTUATION_TRANSLATION)
    unique_words = words.hashes.as_sets()
    prefixes = word_prefix_keys(folded_texts, words).sorted()
    terms = [unique_words.values]
    row_ids = [unique_words.owners]
    for n_bytes in STEM_BYTES:
        stems = prefixes.holding(prefixes.values >> 8 * (8 - n_bytes))
        run_starts = np.flatnonzero(stems.starts_run())
        counts = np.diff(run_starts, append=len(prefixes.values))
        run_row_ids = prefixes.owners[run_starts]
        is_long_enough = stems.values[run_starts] & 0xFF > 0
        is_selected = is_long_enough & (
            counts * WORDS_PER_STEM >= prefixes.lengths[run_row_ids]
        )
        terms.append(mix64(stems.values[run_starts[is_selected]]))
        row_ids.append(run_row_ids[is_selected])
    terms = np.concatenate(terms).view(np.int64)
    row_ids = np.concatenate(row_ids)
    order = np.argsort(row_ids, kind="stable")
    return RaggedArray.from_owners(terms[order], row_ids[order], len(folded_texts))


class VoterEnsemble:
    """Evaluates all voters into one bitmask per text, with bit ``i`` set if voter ``i`` matches."""

    def __init__(self, voters: Sequence[Voter]):
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters are supported; join some lexicons"
            )
        bits_by_term: dict[int, int] = {}
        for bit, voter in enumerate(voters):
            for term in voter.terms:
                bits_by_term[term] = bits_by_term.get(term, 0) | 1 << bit
        self.terms = pd.Index(list(bits_by_term), dtype=np.int64)
        self._bits = np.array([*bits_by_term.values(), 0])
        self._patterns = {
            bit: voter.pattern for bit, voter in enumerate(voters) if voter.pattern
        }

    def votes(self, folded_texts: pa.Array) -> np.ndarray:
        terms = extract_term_sets(folded_texts)
        votes = np.zeros(len(folded_texts), np.int64)
        bits = self._bits[self.terms.get_indexer(terms.values)]
        hits = terms.holding(bits).where(bits > 0)
        np.bitwise_or.at(votes, hits.owners, hits.values)
        for bit, pattern in self._patterns.items():
            votes[np.asarray(pc.match_substring_regex(folded_texts, pattern))] |= (
                1 << bit
            )
        return votes
