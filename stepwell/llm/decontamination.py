"""Detection of benchmark contamination in training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.positional_index import PositionalIndex

_COVERED_WORDS = """
    aggregate(
        hit_spans,
        struct(0L AS covered, 0L AS reach),
        (so_far, span) -> struct(
            so_far.covered + greatest(span.end - greatest(span.start, so_far.reach), 0) AS covered,
            greatest(span.end, so_far.reach) AS reach
        )
    ).covered
"""


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, *, slop: int = 0
) -> DataFrame:
    """Measure the overlap between each indexed document and the items of ``benchmark``.

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of the
    whole item if it is shorter. A match may contain up to ``slop`` intervening words. The result
    has ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (sorted strings) and
    ``hit_spans`` (word positions).

    Null or empty texts on either side never match. Items with a null id produce hits but are
    omitted from ``item_ids``, and duplicate ids are listed once. If the benchmark is empty, no
    document is contaminated. Extra columns are ignored.
    """
    hits = (
        index.search(benchmark, window=window, slop=slop)
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
            F.expr("sort_array(collect_set(struct(start, end))) AS hit_spans"),
        )
    )
    return (
        index.documents()
        .join(hits, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"coalesce({_COVERED_WORDS}, 0) AS n_hit",
            "hit_spans IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(hit_spans, array()) AS hit_spans",
        )
    )
