"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements the size-aware join of Deng, Tao and Li ("Overlap Set Similarity Joins with Theoretical
Guarantees", SIGMOD 2018), applied to the rarest shingles of each set:

1. Documents that differ only in shingles unique to them are deduplicated into a single *set*.
2. Two similar sets share two prefix tokens. A *light* set enumerates its prefix token pairs, which
   are highly selective. A *heavy* set has too many pairs, so it scans the inverted lists of single
   tokens instead. The size boundary between the two is chosen to minimise the estimated cost.
3. Lists with the same minimum set id, their *leader*, are merged into one group, so a set is
   shuffled once per group rather than once per token.
4. The sets in each group are compared exactly; see :mod:`stepwell.llm.set_groups`.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.analytics.graphs import connected_components
from stepwell.llm.corpus import get_document_texts
from stepwell.llm.salting import join_summary, collect_salts
from stepwell.llm.set_groups import link_within_groups
from stepwell.llm.shingles import HASH_BITS, build_shingle_sets
from stepwell.storage.scratch import Stage, materialize, working_tables

COMPARISON_COST = 0.005
"""Cost of comparing two sets within a tile, relative to the cost of shuffling one key."""


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    boundary: int | None = None,
    block_bytes: int = 6 << 20,
    tile_sets: int = 1024,
    tile_bytes: int = 2 << 20,
) -> DataFrame:
    """Link documents with Jaccard similarity >= ``threshold`` and find the connected components.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are identified by a 58-bit hash. The
    result has one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the component) and ``n_links`` (the number of other documents directly linked to it).

    Sets smaller than ``boundary`` are light; by default it is chosen by estimated cost. The
    boundary, block size and tile sizes do not affect the result.

    Documents with null text or no words have no links. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. Extra columns are ignored, and empty input returns an
    empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    with working_tables(docs.sparkSession) as stage:
        members = stage(
            build_shingle_sets(
                get_document_texts(docs), shingle_words, ratio, block_bytes
            )
        )
        sets = stage(_deduplicate_sets(members, ratio))
        keys = _keys(
            sets, ratio, choose_boundary(sets) if boundary is None else boundary
        )
        groups = _find_list_leaders(keys, stage)
        links = stage(
            link_within_groups(sets, groups, ratio, tile_sets, tile_bytes, stage)
        )
        return materialize(
            _label_members(members, stage(_label_sets(sets, links, ratio)))
        )


def choose_boundary(sets: DataFrame) -> int:
    """Return the power-of-two size below which subset enumeration is cheaper than list scans.

    A light set costs one key per prefix token pair. A heavy set costs one key per token, plus one
    comparison per member of its longest inverted list, whose length is derived from the token rank.
    """
    max_list_length = f"pow(2, shiftright(prefix[probes - 1], {HASH_BITS})) / copies"
    size_buckets = (
        sets.groupBy(F.expr("length(bin(size)) AS bits"))
        .agg(
            F.expr("sum(probes * (probes + 1) / 2) AS light"),
            F.expr(f"sum(probes + {COMPARISON_COST} * {max_list_length}) AS heavy"),
        )
        .collect()
    )
    costs = [
        sum(b.light if b.bits <= bits else b.heavy for b in size_buckets)
        for bits in range(33)
    ]
    return 1 << costs.index(min(costs))


def _deduplicate_sets(members: DataFrame, ratio: Fraction) -> DataFrame:
    min_overlap = (
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    return (
        members.where("signature IS NOT NULL")
        .groupBy("signature", "size")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.expr("count(1) AS copies"),
            F.first("shared").alias("shared"),
            F.first("prefix").alias("prefix"),
            collect_salts("doc_id"),
        )
        .selectExpr("*", "length(shared) DIV 8 AS n_shared", f"{min_overlap} AS needed")
        .selectExpr("*", "n_shared - needed + 1 AS probes")
    )


def _keys(sets: DataFrame, ratio: Fraction, boundary: int) -> DataFrame:
    """Return each set's inverted list keys. A list is used only if a member has ``seeks`` set."""
    pair_keys = (
        sets.where(f"size < {boundary}")
        .selectExpr("set_id", "prefix", "posexplode(prefix) AS (place, one)")
        .selectExpr("set_id", "one", "explode(slice(prefix, 1, place)) AS other")
        .selectExpr("xxhash64(one, other) AS key", "set_id", "true AS seeks")
    )
    # Sets that need only one overlapping token may not share a pair, so they must scan too.
    needs_scan = f"size >= {boundary} OR needed < 2"
    postings = sets.where(
        f"{needs_scan} OR size * {ratio.denominator} >= {boundary * ratio.numerator}"
    ).selectExpr(
        "explode(slice(prefix, 1, int(probes))) AS key",
        "set_id",
        f"{needs_scan} AS seeks",
    )
    return pair_keys.unionByName(postings)


def _find_list_leaders(keys: DataFrame, stage: Stage) -> DataFrame:
    """Return each set that shares an inverted list, with the sorted ``leaders`` of those lists."""
    list_summaries = stage(
        keys.groupBy("key")
        .agg(
            F.min("set_id").alias("leader"),
            F.expr("bool_or(seeks) AND min(set_id) < max(set_id) AS matters"),
            collect_salts("set_id"),
        )
        .where("matters")
    )
    return (
        join_summary(keys, list_summaries, "key", spread_by="set_id")
        .select("set_id", "leader")
        .distinct()
        .groupBy("set_id")
        .agg(F.expr("sort_array(collect_list(leader)) AS leaders"))
    )


def _label_sets(sets: DataFrame, links: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each set's connected component and its number of links per document."""
    components = connected_components(links.select("set_id", "root"))
    copies_are_similar = (
        f"n_shared * {ratio.denominator} >= (2 * size - n_shared) * {ratio.numerator}"
    )
    return (
        sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .selectExpr(
            "signature",
            "salts",
            "coalesce(component, set_id) AS component",
            f"coalesce(links, 0) + if({copies_are_similar}, copies - 1, 0) AS n_links",
        )
    )


def _label_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    doc_signatures = members.select("doc_id", "size", "signature")
    return (
        join_summary(doc_signatures, labels, "signature", spread_by="doc_id")
        .unionByName(
            doc_signatures.where("signature IS NULL"), allowMissingColumns=True
        )
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(n_links > 0, component, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
