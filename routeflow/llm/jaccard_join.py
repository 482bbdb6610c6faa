"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering built on it.

Prefix filtering joins sets only on shingles in their rarest-first prefixes. Length, positional and
suffix filters run inside that join using a few numeric fields per side, and each remaining
candidate pair is verified once. See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection" (2008).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.batches import sanitized_text, with_arrow_columns
from routeflow.llm.shingle_prefixes import (
    PARITY_COLUMNS,
    build_rare_first_prefixes,
    set_id,
    build_shingle_sets,
)
from routeflow.llm.tables import read_corpus_table
from routeflow.operators.components import component_representatives
from routeflow.operators.lookup import Lookup
from routeflow.storage import materialize

# Sets sharing a shingle are salted into blocks of about this size, each with its own join key.
BLOCK_SETS = 512


class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``width`` words is
    a single shingle. Null or blank text has no shingles and is never linked, nor are rows with a
    null ``doc_id``. Rows with identical sets, including duplicate rows, are compared once and
    represented by their smallest id. Shingles are compared as 64-bit hashes. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        self._rows = materialize(
            build_rare_first_prefixes(texts, width, self._threshold), "prefixes"
        )

        valid_rows = self._rows.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
        distinct_sets = valid_rows.groupBy("set_id", "size").agg(
            F.min("doc_id").alias("doc_id"), F.any_value("prefix").alias("prefix")
        )
        self._classes = materialize(distinct_sets, "classes")
        self._postings = self._shared_postings()
        self._sets = self._sets_to_verify(texts, width)

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and the ``representative_id`` of its set."""
        return self._per_row(self._classes, "representative_id")

    def pairs(self) -> DataFrame:
        """Return each linked pair of distinct sets once, by representative id: ``left_id``,
        ``right_id``, ``n_shared`` and ``similarity``. Prefer ``components`` if you only need
        clusters, since the number of pairs is quadratic in the size of a near-duplicate cluster.
        """
        return self._all_links().drop("a", "b")

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked to
        it. Identical sets are counted, not paired, so this costs about the same as ``pairs``.
        """
        rows = self._rows.selectExpr(
            "doc_id", "if(doc_id IS NULL, NULL, set_id) AS set_id"
        )
        set_counts = Lookup(
            rows.dropna().groupBy("set_id").agg(F.count("*").alias("n"))
        )
        edges = self._all_links().selectExpr("stack(2, a, b, b, a) AS (own, set_id)")
        neighbor_counts = set_counts.join(
            materialize(edges, "links"), ["set_id"]
        ).select("own", "n")
        partial_counts = set_counts.table.selectExpr("set_id", "n - 1 AS n").union(
            neighbor_counts
        )
        totals = Lookup(partial_counts.groupBy("set_id").agg(F.sum("n").alias("n")))
        return totals.join(rows, ["set_id"], "left").selectExpr(
            "doc_id", "nvl(n, 0) AS n_links"
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
        connected component.

        Each set is first compared with one pivot per shingle, which clusters near-duplicates under
        one representative (the hub) in linear time. Only sets with different hubs are then paired.
        """
        entry, pivot = F.col("entry"), F.col("pivot")
        pivot_candidates = self._postings.where(self._passes_filters(entry, pivot))
        pivot_pairs = materialize(
            _distinct_pairs(pivot_candidates, entry, pivot), "candidates"
        )
        hubs = component_representatives(self._verify(pivot_pairs).select("a", "b"))

        postings = _with_representatives(
            self._postings, hubs, hub="entry.set_id", main_hub="pivot.set_id"
        )
        postings = postings.selectExpr(
            "shingle", "entry", "hub", "hub = main_hub AS settled"
        )
        candidates = self._candidates(materialize(postings, "postings"))
        cross_hub_links = materialize(
            self._verify(candidates.join(pivot_pairs, ["a", "b"], "anti")), "links"
        )
        representatives = component_representatives(
            _with_representatives(cross_hub_links, hubs, a="a", b="b")
        )

        sets = _with_representatives(
            self._classes.select("set_id", "doc_id"), hubs, hub="set_id"
        )
        sets = _with_representatives(sets, representatives, group="hub")
        min_ids = Lookup(sets.groupBy("group").agg(F.min("doc_id").alias("doc_id")))
        return self._per_row(
            min_ids.join(sets.drop("doc_id"), ["group"]), "component_id"
        )

    def _all_links(self) -> DataFrame:
        unclustered = self._postings.withColumns(
            {"hub": F.col("entry.set_id"), "settled": F.lit(False)}
        )
        return self._verify(self._candidates(unclustered))

    def _per_row(self, ids_by_set: DataFrame, name: str) -> DataFrame:
        ids = Lookup(ids_by_set.select("set_id", F.col("doc_id").alias(name)))
        rows = ids.join(
            self._rows.select("doc_id", "size", "set_id"), ["set_id"], "left"
        )
        resolved_id = F.when(F.col("doc_id").isNotNull(), F.coalesce(name, "doc_id"))
        return rows.select(
            "doc_id", F.col("size").alias("n_shingles"), resolved_id.alias(name)
        )

    def _shared_postings(self) -> DataFrame:
        """Build an inverted index of the prefix shingles that can produce a candidate pair.

        Each posting has a ``shingle``, a set's ``entry`` and the shingle's ``pivot``: the entry
        with the fewest rarer shingles, which in a near-duplicate cluster is the original.
        """
        entry = F.col("entry")
        postings = self._classes.select("set_id", "size", F.inline("prefix")).select(
            "shingle",
            F.struct("set_id", "size", "remaining", *PARITY_COLUMNS).alias("entry"),
        )
        pivots = postings.groupBy("shingle").agg(
            F.min(F.struct(entry["size"] - entry["remaining"], entry))["entry"].alias(
                "pivot"
            ),
            ((F.count("*") > 1) & F.bool_or(self._may_overlap(entry, entry))).alias(
                "is_shared"
            ),
        )
        pivots = Lookup(pivots.where("is_shared").drop("is_shared"))
        return materialize(pivots.join(postings, ["shingle"]), "postings")

    def _sets_to_verify(self, texts: DataFrame, width: int) -> DataFrame:
        """Materialize only the shingle sets that may be needed, as they are larger than the text."""

        def compute_shingle_sets(texts: pa.Array) -> tuple:
            sets = build_shingle_sets(texts, width)
            return (
                list(map(set_id, sets)),
                sets.holding(sets.values.view(np.int64)).to_arrow(),
            )

        candidate_set_ids = self._postings.select("entry.set_id").distinct()
        ids = Lookup(
            self._classes.join(candidate_set_ids, "set_id", "left_semi").select(
                "doc_id"
            )
        )
        schema = "set_id binary, shingles array<bigint>"
        sets = with_arrow_columns(
            ids.pick(texts, ["doc_id"]), compute_shingle_sets, schema, F.col("text")
        )
        distinct_sets = sets.groupBy("set_id").agg(
            F.min("doc_id"), F.any_value("shingles")
        )
        return materialize(distinct_sets.toDF("set_id", "doc_id", "shingles"), "sets")

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return the pairs with different hubs that pass all filters for at least one shingle.

        Sets that can be the smaller side of a pair are bucketed by shingle, size and ``settled``
        (whether they share the pivot's hub). Each set is checked against bucket-level bounds first
        and joined only to buckets that pass, so settled sets are never paired with each other,
        however many there are.
        """
        entry = F.col("entry")
        other = F.col("other")
        bound = F.col("bound")
        bucket_cols = ["shingle", "size", "other_settled"]
        smaller = postings.where(self._may_overlap(entry, entry)).selectExpr(
            *("shingle", "entry.size", "settled AS other_settled"),
            *("entry AS other", "hub AS other_hub"),
        )
        buckets = smaller.groupBy(*bucket_cols).agg(
            F.struct("size", F.max(other["remaining"]).alias("remaining")).alias(
                "bound"
            ),
            F.ceil(F.count("*") / BLOCK_SETS).alias("n_blocks"),
        )
        buckets = Lookup(buckets)
        salt = F.pmod(F.xxhash64(other["set_id"]), "n_blocks")
        blocks = buckets.join(smaller, bucket_cols).select(
            *smaller.columns, salt.alias("block")
        )

        probes = buckets.join(postings, ["shingle"]).where(
            ~(F.col("settled") & F.col("other_settled"))
            & (bound["size"] <= entry["size"])
            & self._may_overlap(entry, bound)
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        probes = probes.select(*bucket_cols, "entry", "hub", all_salts.alias("block"))
        candidates = probes.join(blocks, [*bucket_cols, "block"]).where(
            (F.col("hub") != F.col("other_hub"))
            & ((other["size"] < entry["size"]) | (other["set_id"] < entry["set_id"]))
            & self._passes_filters(entry, other)
        )
        return _distinct_pairs(candidates, entry, other)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose exact Jaccard similarity meets the threshold.

        Uses plain joins on materialized tables so that Spark's skew handling can split hot keys.
        """
        for side in ("a", "b"):
            pairs = pairs.join(self._sets.toDF(side, f"{side}_id", f"{side}_set"), side)
        size_sum = F.size("a_set").cast("long") + F.size("b_set")
        overlap = F.array(F.size(F.array_intersect("a_set", "b_set")).cast("long"))
        pairs = pairs.withColumn("n_shared", F.explode(overlap))
        n_shared = F.col("n_shared")
        return pairs.where(self._is_enough(n_shared, size_sum)).select(
            "a",
            "b",
            F.least("a_id", "b_id").alias("left_id"),
            F.greatest("a_id", "b_id").alias("right_id"),
            n_shared,
            (n_shared / (size_sum - n_shared)).alias("similarity"),
        )

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        threshold = self._threshold
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    def _may_overlap(self, x: Column, y: Column) -> Column:
        """Apply the length and positional filters.

        The filters assume the current shingle is the rarest one the two sets share. A true match
        always passes for that shingle, so failing for a later one is harmless.
        """
        size_sum = x["size"] + y["size"]
        length_filter = self._is_enough(F.least(x["size"], y["size"]), size_sum)
        return length_filter & self._is_enough(
            F.least(x["remaining"], y["remaining"]), size_sum
        )

    def _passes_filters(self, x: Column, y: Column) -> Column:
        """Apply the length, positional and suffix filters.

        Each mismatched parity bit implies at least one shingle that differs between the suffixes.
        """
        hamming_dist = sum(
            F.bit_count(x[name].bitwiseXOR(y[name])) for name in PARITY_COLUMNS
        )
        max_overlap = F.shiftright(x["remaining"] + y["remaining"] - hamming_dist, 1)
        return self._may_overlap(x, y) & self._is_enough(
            max_overlap, x["size"] + y["size"]
        )


def _with_representatives(
    rows: DataFrame, representatives: Lookup, **id_cols: str
) -> DataFrame:
    """For each ``name=column``, add a column ``name`` with the representative of the set in
    ``column``. An unlinked set is its own representative.
    """
    for name, column in id_cols.items():
        joined = representatives.join(
            rows.withColumn("node", F.col(column)), ["node"], "left"
        )
        rows = joined.withColumn(name, F.coalesce("leader", "node")).drop(
            "node", "leader"
        )
    return rows


def _distinct_pairs(rows: DataFrame, x: Column, y: Column) -> DataFrame:
    ids = x["set_id"], y["set_id"]
    pairs = rows.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"))
    return pairs.where("a != b").distinct()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each cluster.

    Rows that share an id are duplicates of one document, and at most one of them is kept. All
    other unlinked rows are kept, including those with no words or a null id.
    """
    components = (
        JaccardJoin(docs, width, threshold).components().dropna(subset="doc_id")
    )
    keep_flags = components.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    duplicate_ids = Lookup(keep_flags.where("NOT stays OR n_rows > 1").drop("n_rows"))
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    rows = duplicate_ids.join(rows, ["doc_id"], "left")
    duplicates_by_id = rows.where("stays").groupBy("doc_id")
    deduplicated = duplicates_by_id.agg(F.min_by("row", F.to_json("row")).alias("row"))
    return (
        rows.where("stays IS NULL").select("row.*").union(deduplicated.select("row.*"))
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, width=3, threshold=0.9).components()


SIMILAR_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 1, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])
    )) AS shingle
    FROM worded WHERE len(w) > 0
), sized AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingled x JOIN shingled y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sized x ON x.doc_id = a JOIN sized y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sized JOIN reached USING (doc_id) GROUP BY ALL
"""
