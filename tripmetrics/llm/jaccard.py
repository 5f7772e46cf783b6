"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Given a global shingle order, if two sets need an overlap of ``o`` to be similar, their first ``m``
common shingles lie within the first ``size - o + m`` of each. A longer prefix costs more to
compare but leaves fewer candidate pairs to verify, so each document uses the ``m`` with the lowest
estimated cost (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

1. Deduplicate documents with identical sets, using the lowest id as the representative.
2. Prefilter on hash-ordered prefixes, which need no frequencies, to drop sets that share too little
   with the whole corpus to have a match. This loses no links and lets most sets skip the next step.
3. Sort the shingles of the remaining sets by ascending frequency, and choose ``m`` for each set.
4. Join sets on shingles that occur early enough in both to be their first common one. If their
   extended prefixes share ``m`` shingles, verify the pair against the full sets.

Shingles are 64-bit hashes of ASCII-lowercased words. A text shorter than one shingle uses its whole
word sequence as its only shingle. A null or blank text has no shingles and is never linked. Rows
with a null ``doc_id`` are dropped, and duplicate ids resolve to the text with the most shingles.
Other columns are ignored, and empty input returns an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tripmetrics.llm.arrays import (
    hash_sequences,
    counts_to_offsets,
    run_offsets,
    segment_indices,
)
from tripmetrics.llm.frames import Columns, select_texts_with_id, map_blocks, per_block
from tripmetrics.llm.words import Words
from tripmetrics.operators.graphs import connected_components
from tripmetrics.operators.joins import prepare_for_skew_join
from tripmetrics.sources.scratch import Workspace, materialize, workspace

# The prefilter extends a prefix by one shingle per this many shingles in the set.
_SHINGLES_PER_SCREEN_MATCH = 8

_SET_COLUMNS = (
    "doc_id long, size long, set_name binary, shingles array<long>, spare long"
)


@dataclass(frozen=True)
class JaccardRule:
    """Rule that links documents whose shingle sets have a Jaccard similarity >= ``percent``.

    ``max_matches`` caps the prefix matches required per document and affects only performance.
    """

    percent: int = 75
    shingle_words: int = 5
    max_matches: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(f"not a usable rule: {self}")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return ceil(size * self.percent / 100)

    def needed_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the overlap required to link two sets of these sizes."""
        return ceil((size + other_size) * self.percent / (100 + self.percent))


def jaccard_components(docs: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """Return ``n_shingles`` and ``component_id``, the lowest connected id, for each ``doc_id``.

    Large near-duplicate clusters are never expanded into all pairs. Sets are first compared with
    one leader per prefix shingle, which connects such clusters at linear cost. The full self-join
    then skips pairs within a component, as they cannot change the result.
    """
    with workspace(docs.sparkSession, "jaccard") as work:
        members, sets, prefixes = _build_sets_and_prefixes(docs, rule, work)
        links = work.save(
            _verified(_pairs_with_leaders(prefixes, rule), prefixes, sets)
        )
        components = connected_components(links.select("doc_id", "other_id"), work)

        labelled = prefixes.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
        cross_links = _verified(
            _pairs_across_components(labelled, rule), prefixes, sets
        )
        cross_links, metrics = work.save_with(
            cross_links.select("doc_id", "other_id"), links=count("*")
        )
        if metrics["links"]:
            components = connected_components(components.union(cross_links), work)

        assignments = members.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        component_id = coalesce("component", "set_id").alias("component_id")
        return materialize(assignments.select("doc_id", "n_shingles", component_id))


def jaccard_pairs(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets, and the mapping from documents to sets.

    The links have ``doc_id``, ``other_id`` and ``jaccard``, with one row per pair. The mapping has
    ``doc_id``, ``n_shingles`` and ``set_id``, the id that represents the document in the links. The
    link count is quadratic in the size of a near-duplicate cluster; to deduplicate, use
    ``jaccard_components``.
    """
    with workspace(docs.sparkSession, "jaccard") as work:
        members, sets, prefixes = _build_sets_and_prefixes(docs, rule, work)
        singletons = prefixes.withColumn("component", col("doc_id"))
        links = _verified(_pairs_across_components(singletons, rule), prefixes, sets)
        return materialize(links), materialize(members)


def adaptive_prefixes(sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Compute each set's longest ``prefix``, rarest first, and its required number of ``matches``.

    Shingles unique to one set cannot match and are dropped; ``shared`` counts the rest.
    """
    size = col("size")
    remaining = col("remaining")
    depth = col("depth")
    postings = sets.select("doc_id", size, explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg((count("*") - 1).alias("rivals"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("rivals"), "shingle")

    def count_lookups(matches: int) -> Column:
        return F.sum(when(depth <= matches, col("rivals").cast("double")))

    def estimate_cost(matches: int) -> Column:
        """Estimate the cost of requiring ``matches`` prefix matches.

        Each candidate costs a prefix comparison. Each one that passes also costs a full set
        comparison and accounts for at least ``matches`` lookups.
        """
        n_passing = least(count_lookups(1), count_lookups(matches) / matches)
        cost = count_lookups(1) * count_if(depth <= matches) + n_passing * size
        estimate = struct(cost.alias("cost"), lit(matches).alias("matches"))
        return when(rule.least_overlap(size) >= matches, estimate)

    cheapest = array_min(array(*map(estimate_cost, range(1, rule.max_matches + 1))))
    rarest_first = sort_array(collect_list(struct(remaining, "shingle")), asc=False)
    return (
        postings.join(
            prepare_for_skew_join(frequencies.filter("rivals > 0")), "shingle"
        )
        .withColumn("remaining", row_number().over(frequency_window))
        .withColumn("depth", rule.least_overlap(size) - remaining + 1)
        .filter(depth <= rule.max_matches)
        .groupBy("doc_id", size)
        .agg(F.max(remaining), cheapest["matches"], rarest_first["shingle"])
        .toDF("doc_id", "size", "shared", "matches", "prefix")
        .filter(col("shared") >= rule.least_overlap(size))
    )


def _build_sets_and_prefixes(
    docs: DataFrame, rule: JaccardRule, work: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the document-to-set mapping, the candidate sets and their prefixes."""
    texts = select_texts_with_id(docs)
    with workspace(docs.sparkSession, "screen") as scratch:
        hash_prefixes = map_blocks(
            texts, per_block(_shingle_sets, rule, True), _SET_COLUMNS
        )
        largest = F.max(struct("size", "set_name", "spare", "shingles")).alias(
            "largest"
        )
        hash_prefixes = scratch.save(
            hash_prefixes.groupBy("doc_id").agg(largest).select("doc_id", "largest.*")
        )
        representatives = hash_prefixes.filter("size > 0").groupBy("set_name", "spare")
        representatives = prepare_for_skew_join(
            representatives.agg(F.min("doc_id").alias("set_id"))
        )
        members = work.save(
            hash_prefixes.join(representatives, "set_name", "left")
            .select("doc_id", "size", coalesce("set_id", "doc_id"))
            .toDF("doc_id", "n_shingles", "set_id")
        )
        candidates = work.save(_filter_candidate_sets(hash_prefixes, representatives))
    candidate_texts = texts.join(candidates, "doc_id", "semi")
    sets = map_blocks(
        candidate_texts, per_block(_shingle_sets, rule, False), _SET_COLUMNS
    )
    sets = sets.join(candidates, ["doc_id", "set_name"], "semi").dropDuplicates(
        ["doc_id", "set_name"]
    )
    sets = work.save(sets.select("doc_id", "size", "shingles"))
    return members, sets, work.save(adaptive_prefixes(sets, rule))


def _shingle_sets(
    block: pa.RecordBatch, rule: JaccardRule, heads_only: bool
) -> Columns:
    """Compute each text's distinct shingles in hash order.

    If ``heads_only`` is set, return only the prefix used by the prefilter. A set can have a match
    only if at most ``spare`` shingles in that prefix occur in no other prefix.
    """
    words = Words(pc.ascii_lower(block["text"]))
    widths = np.minimum(words.counts, rule.shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    row_indices, positions = segment_indices(counts)
    shingles = np.empty(len(row_indices), np.uint64)
    for width in np.unique(widths):
        mask = widths[row_indices] == width
        shingles[mask] = hash_sequences(
            words.hashes, (words.offsets[row_indices] + positions)[mask], width
        )
    sorted_shingles = map(
        np.sort, np.split(shingles.view(np.int64), counts_to_offsets(counts)[1:-1])
    )
    sets = [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_shingles]

    sizes = np.array([len(hashes) for hashes in sets])
    overlaps = -(-sizes * rule.percent // 100)
    lengths = np.minimum(
        sizes, sizes - overlaps + 1 + sizes // _SHINGLES_PER_SCREEN_MATCH
    )
    # The smallest possible matching set has ``overlaps`` shingles and the shortest prefix extension.
    min_matches = 1 + overlaps // _SHINGLES_PER_SCREEN_MATCH
    return {
        "doc_id": block["doc_id"],
        "size": sizes,
        "set_name": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
        "shingles": (
            [hashes[:length] for hashes, length in zip(sets, lengths)]
            if heads_only
            else sets
        ),
        "spare": lengths - min_matches,
    }


def _filter_candidate_sets(
    hash_prefixes: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``set_name`` of the sets whose hash-ordered prefix allows a match."""
    unique_counts = (
        hash_prefixes.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(count("*").alias("private"))
    )
    candidates = representatives.join(unique_counts, "set_id", "left").filter(
        "coalesce(private, 0) <= spare"
    )
    return candidates.select(col("set_id").alias("doc_id"), "set_name")


def _probe_shingles(prefixes: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return each ``shingle`` that can be a first match, with an upper bound on the overlap."""
    exploded = prefixes.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).drop("prefix")
    probes = exploded.withColumn("remaining", col("shared") - col("place"))
    return probes.filter(col("remaining") >= rule.least_overlap(col("size")))


def _pairs_with_leaders(prefixes: DataFrame, rule: JaccardRule) -> DataFrame:
    """Pair each set with the leader of each of its probe shingles.

    The leader is the set with the lowest fraction of unshared shingles, a likely cluster centre.
    """
    probes = _probe_shingles(prefixes, rule)
    unique_fraction = 1 - col("shared") / col("size")
    leader = F.min(struct(unique_fraction, "doc_id", "size", "remaining")).alias(
        "other"
    )
    leaders = prepare_for_skew_join(probes.groupBy("shingle").agg(leader))
    return _apply_positional_filter(probes.join(leaders, "shingle"), rule)


def _pairs_across_components(prefixes: DataFrame, rule: JaccardRule) -> DataFrame:
    """Pair each set with smaller sets in other components that share a possible first match.

    Probes are first joined to one summary row per shingle and component, then expanded to the
    members of only those other components that pass the size and positional filters.
    """
    size = col("size")
    remaining = col("remaining")
    probes = _probe_shingles(prefixes, rule)
    join_keys = ["shingle", "other_component"]
    inverted_index = (
        probes.filter(remaining >= rule.needed_overlap(size, size))
        .select("shingle", "component", struct("doc_id", size, remaining))
        .toDF(*join_keys, "other")
    )
    summaries = inverted_index.groupBy(*join_keys).agg(
        F.min("other.size").alias("smallest"),
        F.max("other.remaining").alias("most_remaining"),
    )
    return _apply_positional_filter(
        probes.join(prepare_for_skew_join(summaries), "shingle")
        .filter("component != other_component AND size >= smallest")
        .filter(
            least(remaining, "most_remaining")
            >= rule.needed_overlap(size, col("smallest"))
        )
        .join(inverted_index, join_keys)
        .filter("other.size < size OR (other.size = size AND other.doc_id < doc_id)"),
        rule,
    )


def _apply_positional_filter(candidates: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return the distinct pairs with enough shingles left in both to reach the required overlap."""
    required_overlap = rule.needed_overlap(col("size"), col("other.size"))
    return (
        candidates.filter("doc_id != other.doc_id")
        .filter(least("remaining", "other.remaining") >= required_overlap)
        .select(
            "doc_id",
            col("other.doc_id").alias("other_id"),
            required_overlap.alias("needed"),
        )
        .distinct()
    )


def _verified(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the pairs that have enough prefix matches and whose full sets meet the threshold."""
    other_prefixes = prefixes.select("doc_id", "shared", "prefix")
    other_prefixes = other_prefixes.toDF("other_id", "other_shared", "other_prefix")
    extended_prefixes = [
        F.slice(
            f"{side}prefix", 1, col(f"{side}shared") - col("needed") + col("matches")
        )
        for side in ("", "other_")
    ]
    return (
        pairs.join(prefixes.drop("size"), "doc_id")
        .join(other_prefixes, "other_id")
        .filter(F.size(array_intersect(*extended_prefixes)) >= col("matches"))
        .join(sets, "doc_id")
        .join(sets.toDF("other_id", "other_size", "other_shingles"), "other_id")
        .withColumn("overlap", F.size(array_intersect("shingles", "other_shingles")))
        .filter("overlap >= needed")
        .selectExpr(
            "doc_id", "other_id", "overlap / (size + other_size - overlap) AS jaccard"
        )
    )
