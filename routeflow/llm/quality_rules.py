"""Quality rules that compare a document's histograms with its language profile.

All rules are Spark SQL expressions, so evaluating them needs no Python UDFs and no shuffle.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeflow.functions.evaluation import evaluate_once, let
from routeflow.llm.batches import temp_column_name, with_struct_fields
from routeflow.llm.tables import read_corpus_table
from routeflow.storage import materialize

# The character classes are whitespace, lowercase letters, these patterns (caseless letters,
# uppercase letters, digits, common punctuation), and a final catch-all class.
_RARE_CLASS_PATTERNS = (
    r"[\p{Lo}\p{Lm}\p{M}]+",
    r"\p{L}+",
    r"\p{N}+",
    r"""[.,;:'"()-]+""",
)
_N_CLASSES = len(_RARE_CLASS_PATTERNS) + 3
_WORD_CHAR = r"[^\x20\x09-\x0D]"
_PROFILES_SCHEMA = (
    "map<string, struct<class_shares: array<double>, words: array<string>, "
    "word_shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference distributions. The last word bin is for out-of-vocabulary words."""

    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class DivergenceLimit:
    """Maximum Jensen-Shannon distance (0 to 1) between a histogram and its language profile.

    Histograms with fewer than ``min_count`` observations are skipped. Sampling noise adds about
    ``(bins - 1) / (5.5 n)`` to the squared distance for ``n`` observations, and the limit allows
    for ``tolerance`` times that amount.
    """

    distance: float
    min_count: int
    tolerance: float = 2.0

    def share_used(self, distance: Column, n: Column, n_bins: Column) -> Column:
        squared_limit = self.distance**2 + self.tolerance * (n_bins - 1) / (
            5.5 * F.greatest(n, F.lit(1))
        )
        return F.zeroifnull(F.when(n >= self.min_count, distance**2 / squared_limit))


CLASS_LIMIT = DivergenceLimit(0.2, min_count=200, tolerance=20.0)
WORD_LIMIT = DivergenceLimit(0.22, min_count=50)


def learn_profiles(docs: DataFrame, **choices: int) -> dict[str, LanguageProfile]:
    """Build a profile for each ``lang`` returned by ``find_common_words(docs, **choices)``.

    Profiles use all of a language's documents and must be robust to junk and duplicates, even at
    a third of the corpus. Class proportions are therefore medians across documents, and word
    proportions are means across documents. Documents with no words or no language are excluded.
    """
    return _profile_corpus(docs.select("text", "lang"), **choices)[1]


def apply_quality_rules(
    docs: DataFrame,
    profiles: dict[str, LanguageProfile],
    characters: DivergenceLimit = CLASS_LIMIT,
    words: DivergenceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add the ``with_base_metrics`` columns, ``class_distance``, ``word_distance`` and ``kept``.

    Each document is compared with the profile for its ``lang``, falling back to the nearest by
    word distance if ``lang`` is null or has no profile. ``kept`` is false if it fails the base
    rules or its combined utilisation of the two limits exceeds 1. Null or empty text has null
    distances and fails the base rules. With no profiles, only the base rules apply.
    """
    histograms_col = temp_column_name()
    vocabs = {lang: profile.words for lang, profile in profiles.items()}
    return _with_rule_results(
        _with_histograms(docs, histograms_col, vocabs),
        histograms_col,
        profiles,
        characters,
        words,
    )


def find_common_words(
    docs: DataFrame,
    n_words: int = 24,
    max_word_chars: int = 6,
    max_languages: int = 200,
) -> dict[str, list[str]]:
    """Return the top ``n_words`` short words for the ``max_languages`` most frequent languages.
    Words are ranked by document frequency, which must be at least 40%, then lexicographically.
    """
    valid_docs = docs.select(F.col("lang").cast("string"), "text").dropna()
    valid_docs = valid_docs.where(F.col("text").rlike(_WORD_CHAR))
    # Every document gets an empty-string sentinel, which ranks first and gives the document count.
    distinct_words = F.array_union(
        F.split(_normalize_whitespace(F.col("text")), " "), F.array(F.lit(""))
    )
    words = valid_docs.select("lang", F.explode(distinct_words).alias("word"))
    words = (
        words.where(F.length("word") <= max_word_chars).groupBy("lang", "word").count()
    )

    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        words.withColumn("rank", rank)
        .where(F.col("rank") <= n_words + 1)
        .groupBy("lang")
    )
    top_words = top_words.agg(
        F.max("count").alias("n"), F.collect_list(F.struct("rank", "word", "count"))
    )
    return {
        lang: [
            word
            for _, word, doc_freq in sorted(ranked)
            if word and 5 * doc_freq >= 2 * n_docs
        ]
        for lang, n_docs, ranked in top_words.orderBy(F.desc("n"), "lang").take(
            max_languages
        )
    }


def _profile_corpus(docs: DataFrame, **choices: int) -> tuple[DataFrame, dict]:
    """Return the documents with ``text`` replaced by ``histograms``, and the language profiles."""
    vocabs = find_common_words(docs, **choices)
    metrics = materialize(
        _with_histograms(docs, "histograms", vocabs).drop("text"), "histograms"
    )
    valid_docs = metrics.where("n_words > 0").selectExpr(
        "string(lang)", "n_words", "histograms.*"
    )
    valid_docs = valid_docs.withColumn(
        "counts", F.try_element_at("by_language", "lang")
    ).dropna()

    # Round the proportions to bound the median's frequency table and keep the sums exact.
    classes = F.col("classes")
    medians = (
        F.median(F.round(classes[i] / _array_sum(classes), 3))
        for i in range(_N_CLASSES)
    )
    n_bins = max(map(len, vocabs.values()), default=0) + 1
    sums = (
        F.sum(F.expr(f"get(counts, {i}) * 10000000 div n_words")) for i in range(n_bins)
    )
    summaries = valid_docs.groupBy("lang").agg(
        F.array(*medians), F.array_compact(F.array(*sums))
    )
    return metrics, {
        lang: LanguageProfile(
            _to_proportions(class_medians), vocabs[lang], _to_proportions(word_sums)
        )
        for lang, class_medians, word_sums in summaries.collect()
    }


def _to_proportions(values: list[float]) -> list[float]:
    return [value / sum(values) if any(values) else 1 / len(values) for value in values]


def _with_histograms(
    docs: DataFrame, output_col: str, vocabs: dict[str, list[str]]
) -> DataFrame:
    """Add the base counts and a struct of character (``classes``) and word (``by_language``) counts."""
    vocab_map = F.from_json(F.lit(json.dumps(vocabs)), "map<string, array<string>>")
    lang = F.col("lang").cast("string")
    tokens = F.col(output_col)["words"]
    is_unknown_lang = F.isnull(F.try_element_at(vocab_map, lang))
    candidates = F.map_filter(vocab_map, lambda key, _: (key == lang) | is_unknown_lang)

    def count_by_language(vocab_tokens: Column) -> Column:
        n_tokens = F.col("n_words")
        return F.transform_values(
            candidates, lambda _, vocab: _word_counts(vocab_tokens, n_tokens, vocab)
        )

    vocab_tokens = F.filter(
        tokens, lambda token: token.isin(sorted(set().union(*vocabs.values())))
    )
    classes = _class_counts(F.col(output_col))
    by_language = let(vocab_tokens, count_by_language)
    histograms = F.struct(classes.alias("classes"), by_language.alias("by_language"))
    return evaluate_once(_with_base_counts(docs, output_col), output_col, histograms)


def _with_rule_results(
    metrics: DataFrame,
    histograms_col: str,
    profiles: dict[str, LanguageProfile],
    characters: DivergenceLimit = CLASS_LIMIT,
    words: DivergenceLimit = WORD_LIMIT,
) -> DataFrame:
    profiles_json = json.dumps(
        {lang: asdict(profile) for lang, profile in profiles.items()}
    )
    profile_map = F.from_json(F.lit(profiles_json), _PROFILES_SCHEMA)
    classes = F.col(histograms_col)["classes"]

    def compute_distances(entry: Column) -> Column:
        profile = profile_map[entry["key"]]
        return F.struct(
            _jensen_shannon_distance(entry["value"], profile["word_shares"]).alias(
                "word_distance"
            ),
            _jensen_shannon_distance(classes, profile["class_shares"]).alias(
                "class_distance"
            ),
            F.size(entry["value"]).alias("n_bins"),
        )

    def evaluate_rules(nearest: Column) -> Column:
        class_distance = nearest["class_distance"]
        word_distance = nearest["word_distance"]
        limit_usage = characters.share_used(
            class_distance, _array_sum(classes), F.size(classes)
        )
        limit_usage += words.share_used(
            word_distance, F.col("n_words"), nearest["n_bins"]
        )
        passed = (~F.col("base_failed") & (limit_usage <= 1)).alias("kept")
        return F.struct(
            class_distance.alias("class_distance"),
            word_distance.alias("word_distance"),
            passed,
        )

    nearest = F.array_min(
        F.transform(
            F.map_entries(F.col(histograms_col)["by_language"]), compute_distances
        )
    )
    return with_struct_fields(metrics, let(nearest, evaluate_rules)).drop(
        histograms_col
    )


def with_base_metrics(docs: DataFrame) -> DataFrame:
    """Add base quality metrics, splitting words on ASCII whitespace. Counts are 0 for null text.

    The columns are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    ``base_failed`` is true if there are fewer than 50 words or more than half are repeated.
    """
    stats_col = temp_column_name()
    return _with_base_counts(docs, stats_col).drop(stats_col)


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace with spaces, using the much slower regex only when needed."""
    needs_regex = reduce(operator.or_, map(text.contains, "\t\v\f\r"))
    regex_replaced = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    return F.when(needs_regex, regex_replaced).otherwise(
        F.replace(text, F.lit("\n"), F.lit(" "))
    )


def _split_on_spaces(normalized: Column) -> Column:
    return F.array_remove(F.split(normalized, " "), "")


def _character_stats(normalized: Column) -> Column:
    """Return character and space counts, plus ``rest``: the text minus spaces and lowercase."""
    without_spaces = F.replace(normalized, F.lit(" "))
    return F.struct(
        F.length(normalized).alias("n_chars"),
        (F.octet_length(normalized) - F.octet_length(without_spaces)).alias("n_blanks"),
        F.regexp_replace(without_spaces, r"\p{Ll}+", "").alias("rest"),
    )


def _with_base_counts(docs: DataFrame, stats_col: str) -> DataFrame:
    """Add the base counts, keeping the ``_character_stats`` and ``words`` in ``stats_col``.

    Each step is a separate column so that it is evaluated once and uses codegen.
    """
    text = F.coalesce("text", F.lit(""))
    stats = F.col(stats_col)
    trigrams_col = temp_column_name()
    docs = evaluate_once(docs, stats_col, _normalize_whitespace(text))
    words = stats["words"]
    docs = evaluate_once(
        docs,
        stats_col,
        _character_stats(stats).withField("words", _split_on_spaces(stats)),
    )
    docs = evaluate_once(
        docs, trigrams_col, F.sort_array(_packed_trigram_hashes(words))
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR))
    counts = {
        "n_words": F.size(words),
        "word_chars": stats["n_chars"] - stats["n_blanks"],
        "n_symbols": F.regexp_count(stats["rest"], F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words, F.col(trigrams_col)),
    }
    fields = F.struct(*(value.cast("long").alias(key) for key, value in counts.items()))
    metrics = with_struct_fields(docs, fields).drop(trigrams_col)
    return metrics.withColumn(
        "base_failed", F.expr("n_words < 50 OR 2 * n_repeat_words > n_words")
    )


def _packed_trigram_hashes(words: Column) -> Column:
    """Pack each word trigram's hash (high 32 bits) and start index (low 32 bits) into a long.

    The last two trigrams are truncated, so they cannot equal any other trigram.
    """

    def pack_trigram(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, F.get(words, start + 1), F.get(words, start + 2))
        return F.shiftleft(trigram_hash.cast("long"), 32) + start

    return F.transform(words, pack_trigram)


def _count_repeated_words(words: Column, sorted_hashes: Column) -> Column:
    """Count words in repeated trigrams. Only trigrams with duplicate hashes are sorted by text."""

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(3))
        )
        return F.struct(trigram.alias("run"), start.alias("start"))

    candidates = _adjacent_duplicates(
        sorted_hashes, lambda packed: F.shiftright(packed, 32)
    )
    trigrams = F.sort_array(F.transform(F.array_distinct(candidates), unpack_trigram))
    starts = let(
        trigrams, lambda arr: _adjacent_duplicates(arr, lambda trigram: trigram["run"])
    )["start"]
    covered = F.transform(F.array_distinct(starts), lambda i: F.array(i, i + 1, i + 2))
    return F.size(F.array_distinct(F.flatten(covered)))


def _adjacent_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return both elements of every adjacent pair with the same ``key``."""
    indices = F.sequence(F.lit(0), F.size(values))
    pair_starts = F.filter(
        indices, lambda i: key(F.get(values, i)) == key(F.get(values, i + 1))
    )
    return F.flatten(
        F.transform(pair_starts, lambda i: F.array(values[i], values[i + 1]))
    )


def _class_counts(stats: Column) -> Column:
    """Count each class from ``_character_stats`` by stripping it in turn and comparing lengths."""

    def remaining_lengths(text: Column, patterns: tuple[str, ...]) -> Column:
        if not patterns:
            return F.array(F.length(text))
        tail = let(
            F.regexp_replace(text, patterns[0], ""),
            lambda r: remaining_lengths(r, patterns[1:]),
        )
        return F.concat(F.array(F.length(text)), tail)

    def to_counts(lengths: Column) -> Column:
        bounds = [stats["n_chars"], stats["n_chars"] - stats["n_blanks"]]
        bounds += [*(lengths[i] for i in range(_N_CLASSES - 2)), F.lit(0)]
        return F.array(*(before - after for before, after in pairwise(bounds)))

    return let(remaining_lengths(stats["rest"], _RARE_CLASS_PATTERNS), to_counts)


def _word_counts(vocab_tokens: Column, n_tokens: Column, vocab: Column) -> Column:
    """Count each ``vocab`` word in ``vocab_tokens`` and append the out-of-vocabulary count."""

    def count_ranks(ranks: Column) -> Column:
        # After sorting in one sentinel per rank, counts are the gaps between first positions.
        sentinels = F.sequence(F.lit(1).cast("long"), F.size(vocab) + 1)
        first_positions = let(
            F.sort_array(F.concat(ranks, sentinels)),
            lambda sorted_ranks: F.transform(
                sentinels, lambda rank: F.array_position(sorted_ranks, rank)
            ),
        )
        counts = let(
            first_positions,
            lambda pos: F.transform(vocab, lambda _, i: pos[i + 1] - pos[i] - 1),
        )
        return F.array_append(counts, (n_tokens - F.size(ranks)).cast("long"))

    ranks = F.transform(vocab_tokens, lambda token: F.array_position(vocab, token))
    return let(F.array_remove(ranks, F.lit(0).cast("long")), count_ranks)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance, or null if the counts sum to zero."""

    def term(p: Column, q: Column) -> Column:
        return (
            sum(F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0) for x in (p, q))
            / 2
        )

    def distance(counts: Column, n: Column) -> Column:
        divergence = _array_sum(
            F.zip_with(counts, reference, lambda count, q: term(count / n, q))
        )
        return F.when(n > 0, F.sqrt(F.greatest(divergence, F.lit(0.0))))

    return let(
        counts, lambda counts: let(_array_sum(counts), lambda n: distance(counts, n))
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the corpus and apply the quality rules, computing the histograms once for both."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    metrics, profiles = _profile_corpus(docs)
    return _with_rule_results(metrics, "histograms", profiles).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "class_distance", "word_distance"),
    )


BASE_RULES_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
        list_filter(string_split(t, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS i,
        unnest(list_transform(range(1, len(w) - 1), lambda j: [w[j], w[j + 1], w[j + 2]])) AS run
    FROM worded
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list([i, i + 1, i + 2])))) AS n
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
    length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)
"""
