"""All-pairs similarity search within groups of candidate sets, without materialising the pairs.

Each group is split into blocks, and each pair of blocks forms a tile processed by one task. A tile
computes exact overlaps and emits one row per set. A pair is counted only in its first common group.

A large group of near-duplicates would need a very large number of tiles. However, Jaccard distance
is a metric, so the sets within half the maximum distance of the group's centroid form a *clique*:
they are all linked and do not need to be compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.kernels.arrays import (
    from_binary,
    lengths_to_offsets,
    find_sorted_indices,
    value_counts,
)
from stepwell.llm.kernels.overlaps import PackedSets, count_overlaps, min_reachable_ids
from stepwell.llm.salting import join_summary, collect_salts
from stepwell.llm.tasks import batch_from_columns, batch_from_rows
from stepwell.storage.scratch import Stage

_CENTROID_SCHEMA = "leader BIGINT, salts BIGINT, centre BINARY"
_LINK_SCHEMA = "set_id BIGINT, root BIGINT, links BIGINT"


def link_within_groups(
    sets: DataFrame,
    groups: DataFrame,
    ratio: Fraction,
    max_sets: int,
    most_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Return rows of ``set_id``, a set in the same component as ``root``, and a ``links`` count.

    ``groups`` maps each set to the ordered keys of its groups (``leaders``). A set's ``links`` sum
    to the total ``copies`` of all sets with a Jaccard similarity of at least ``ratio``. Blocks are
    limited to roughly ``max_sets`` sets or ``most_bytes`` bytes.
    """
    min_set_bytes = -(-most_bytes // max_sets)
    memberships = stage(
        groups.join(sets, "set_id")
        .selectExpr("*", "posexplode(leaders) AS (turn, leader)")
        .selectExpr(
            "set_id",
            "leader",
            "slice(leaders, 1, turn) AS earlier",
            f"least(greatest(8 * (n_shared + turn), {min_set_bytes}), {most_bytes}) AS load",
        )
    )
    cliques = stage(
        _find_cliques(sets, memberships, (1 + ratio) / 2, most_bytes, stage)
    )
    memberships = memberships.join(cliques.drop("copies"), "set_id", "left")
    tile_links = _tiles(sets, memberships, most_bytes).mapInArrow(
        partial(_compare_tiles, ratio), _LINK_SCHEMA
    )

    clique_stats = cliques.groupBy("clique").agg(
        F.min("set_id").alias("root"),
        F.sum("copies").alias("members"),
        collect_salts("set_id"),
    )
    clique_members = join_summary(cliques, clique_stats, "clique", spread_by="set_id")
    return tile_links.unionByName(
        clique_members.selectExpr("set_id", "root", "members - copies AS links")
    )


def _find_cliques(
    sets: DataFrame,
    seats: DataFrame,
    min_similarity: Fraction,
    most_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Assign one ``clique`` to each set that is close to the centroid of a multi-block group.

    A centroid consists of the tokens found in most sets of one block. The choice of centroid
    affects only performance, never the result.
    """
    large_groups = stage(
        seats.groupBy("leader")
        .agg(
            F.expr(f"ceil(sum(load) / {most_bytes}) AS blocks"), collect_salts("set_id")
        )
        .where("blocks > 1")
        .selectExpr("*", "salts AS all_salts")
    )
    if large_groups.isEmpty():
        return sets.selectExpr("set_id", "copies", "0L AS clique").limit(0)
    large_group_members = join_summary(
        seats, large_groups, "leader", spread_by="set_id"
    ).join(sets.select("set_id", "size", "copies", "shared"), "set_id")
    centroids = (
        large_group_members.where("pmod(xxhash64(set_id), blocks) = 0")
        .select("leader", "all_salts", "shared")
        .groupBy("leader")
        .applyInArrow(lambda block: _compute_centroid(block), _CENTROID_SCHEMA)
    )
    intersection_size = F.arrow_udf(_count_common_tokens, "BIGINT")("shared", "centre")
    union_size = "(size + length(centre) DIV 8 - common)"
    return (
        join_summary(large_group_members, centroids, "leader", spread_by="set_id")
        .withColumn("common", intersection_size)
        .where(
            f"common * {min_similarity.denominator} >= {union_size} * {min_similarity.numerator}"
        )
        .groupBy("set_id", "copies")
        .agg(F.expr("min(xxhash64(centre)) AS clique"))
    )


def _tiles(sets: DataFrame, seats: DataFrame, most_bytes: int) -> DataFrame:
    """Return one row per block and per block pair, except those within a group's largest clique."""
    largest_clique_bytes = "coalesce(max(load) FILTER (WHERE clique IS NOT NULL), 0)"
    group_layouts = (
        seats.groupBy("leader", "clique")
        .agg(F.sum("load").alias("load"), collect_salts("set_id"))
        .groupBy("leader")
        .agg(
            F.expr(
                "max_by(clique, (load, clique)) FILTER (WHERE clique IS NOT NULL) AS core"
            ),
            F.expr(f"ceil({largest_clique_bytes} / {most_bytes}) AS core_blocks"),
            F.expr(
                f"ceil((sum(load) - {largest_clique_bytes}) / {most_bytes}) AS loose_blocks"
            ),
            F.expr("bit_or(salts) AS salts"),
        )
    )
    core_block_id, non_core_block_id = (
        f"pmod(xxhash64(set_id), {kind}_blocks)" for kind in ("core", "loose")
    )
    block_id = f"if(clique = core, loose_blocks + {core_block_id}, {non_core_block_id})"
    num_paired_blocks = "loose_blocks + if(clique = core, 0, core_blocks)"
    return (
        join_summary(
            seats, group_layouts.where("loose_blocks > 0"), "leader", spread_by="set_id"
        )
        .join(sets, "set_id")
        .groupBy(
            "leader",
            F.expr(f"{block_id} AS block"),
            F.expr(f"{num_paired_blocks} AS partners"),
        )
        .agg(F.expr(f"collect_list(struct({', '.join(_TileSide._fields)})) AS side"))
        .selectExpr(
            "leader", "block", "side", "explode(sequence(0, partners - 1)) AS other"
        )
        .groupBy("leader", F.least("block", "other"), F.greatest("block", "other"))
        .agg(
            F.collect_list("side").alias("sides"),
            F.expr("bool_or(block = other) AS is_inner"),
        )
        .where("is_inner OR size(sides) = 2")
        .select("sides")
    )


def _compute_centroid(block: pa.Table) -> pa.Table:
    tokens, counts = value_counts(from_binary(block["shared"], np.int64)[0])
    centroid = tokens[2 * counts > len(block)].tobytes()
    group_fields = (block["leader"][0].as_py(), block["all_salts"][0].as_py())
    return pa.table(batch_from_rows(_CENTROID_SCHEMA, [(*group_fields, centroid)]))


def _count_common_tokens(shared: pa.Array, centres: pa.Array) -> pa.Array:
    def count_intersection(*pair: pa.BinaryScalar) -> int:
        centroid, tokens = (np.frombuffer(packed.as_py(), np.int64) for packed in pair)
        return np.count_nonzero(find_sorted_indices(centroid, tokens) >= 0)

    return pa.array(map(count_intersection, centres, shared), pa.int64())


class _TileSide(NamedTuple):
    set_id: np.ndarray
    size: np.ndarray
    copies: np.ndarray
    clique: np.ndarray
    shared: PackedSets
    earlier: PackedSets

    @classmethod
    def of(cls, members: pa.StructArray) -> _TileSide:
        *numeric_columns, shared, earlier = members.flatten()
        earlier_groups = PackedSets(
            earlier.flatten().to_numpy(),
            lengths_to_offsets(earlier.value_lengths().to_numpy()),
        )
        tokens = PackedSets(*from_binary(shared, np.int64))
        return cls(
            *(column.fill_null(0).to_numpy() for column in numeric_columns),
            tokens,
            earlier_groups,
        )


def _compare_tiles(
    ratio: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = (
            [_TileSide.of(side.values) for side in tile.values]
            for tile in batch["sides"]
        )
        if results := [
            links for sides in tiles for links in _compare_tile_sides(ratio, sides)
        ]:
            yield batch_from_columns(_LINK_SCHEMA, *map(np.concatenate, zip(*results)))


def _compare_tile_sides(
    ratio: Fraction, sides: list[_TileSide]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile side's linked set ids, their smallest reachable ids and their link counts."""
    left, right = sides[0], sides[-1]
    intersection_size = count_overlaps(left.shared, right.shared).astype(np.int64)
    union_size = left.size[:, None] + right.size - intersection_size
    adjacency = intersection_size * ratio.denominator >= union_size * ratio.numerator
    adjacency &= (left.clique[:, None] != right.clique) | (right.clique == 0)
    if len(left.earlier.tokens) and len(right.earlier.tokens):
        adjacency &= count_overlaps(left.earlier, right.earlier) == 0
    if left is right:
        np.fill_diagonal(adjacency, False)
    roots = min_reachable_ids(adjacency, left.set_id, right.set_id)
    for side, root_ids, link_counts in zip(
        sides, roots, (adjacency @ right.copies, left.copies @ adjacency)
    ):
        yield side.set_id[link_counts > 0], root_ids[link_counts > 0], link_counts[
            link_counts > 0
        ]
