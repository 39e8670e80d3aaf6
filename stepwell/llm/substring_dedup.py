"""Word-level exact substring deduplication using suffix automata.

Matching every document against every other document's automaton would be quadratic, so anchors
route each passage to the single reference shard it needs to be compared with:

1. The document with the lowest ``doc_id`` that contains an anchor is its *owner*. Text whose
   anchors appear in no other document is unique and is not processed further.
2. An owner's passages around its anchors form a reference shard, which is built into one
   automaton. A very long owner document has one shard per section.
3. Passages from later documents (query passages) are streamed through that automaton. Their
   matching statistics give the maximal spans of at least the threshold length, which are removed.
4. Windows not found in the owner may still be duplicated among the later documents. They are
   reprocessed, using whole windows as anchors, until none are left unresolved.

Hashes are only used to select candidates. The automata compare actual words, so the result is
exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.corpus import get_document_texts
from stepwell.llm.kernels.anchors import find_anchor_runs
from stepwell.llm.kernels.arrays import lengths_to_offsets, row_sums, run_offsets
from stepwell.llm.kernels.suffix_automaton import SuffixAutomaton
from stepwell.llm.kernels.words import Words, hash_ngrams
from stepwell.llm.salting import join_summary, collect_salts
from stepwell.llm.spans import remove_spans
from stepwell.llm.tasks import (
    batch_from_columns,
    batch_from_rows,
    map_slices,
    iter_text_slices,
)
from stepwell.storage.scratch import Stage, materialize, working_tables

_ANCHOR_RUN_SCHEMA = "anchor BIGINT, doc_id BIGINT, origin INT, first INT, windows INT"
_PASSAGE_SCHEMA = "owner BIGINT, section INT, doc_id BIGINT, origin INT, text BINARY"
_MATCH_RESULT_SCHEMA = "doc_id BIGINT, origin INT, length INT, text BINARY"
"""A word span: a duplicate to remove if ``text`` is null, otherwise still unresolved."""

_MAX_BROADCAST_SHARDS = 2048
_SECTION_WORDS = 1 << 16


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    *,
    broadcast_bytes: int = 1 << 19,
    reader_bytes_per_task: int = 4 << 20,
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words that also occur under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected against the
    original input, and repeats within a single document are kept. The result has one row per
    document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` with its original whitespace,
    and ``removed_spans`` as word positions.

    Automata for the most heavily queried shards are broadcast, up to ``broadcast_bytes`` of
    reference text. All other shards are shuffled with their query passages and replicated at most
    once per ``reader_bytes_per_task`` of query text.

    Null text is treated as empty. Rows with a null id are dropped, rows with the same id are
    deduplicated (keeping the maximum text), other columns are ignored, and empty input produces
    empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts_df = get_document_texts(docs)
    with working_tables(docs.sparkSession) as stage:
        unresolved_df, span_dfs = (
            texts_df.selectExpr("doc_id", "0 AS origin", "binary(text) AS text"),
            [],
        )
        for iteration in count():
            gram = min_words if iteration else max(1, min_words // 4)
            passages_df = stage(
                _find_candidate_passages(
                    unresolved_df, gram, min_words, iteration, stage
                )
            )
            results_df = _match_candidate_passages(
                passages_df, min_words, broadcast_bytes, reader_bytes_per_task, stage
            )
            span_dfs.append(results_df.where("text IS NULL").drop("text"))
            unresolved_df = results_df.where("text IS NOT NULL").drop("length")
            if unresolved_df.isEmpty():
                break
        spans_df = materialize(reduce(DataFrame.unionByName, span_dfs))
    return remove_spans(texts_df, spans_df, of_words=True).selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "string(kept) AS kept_text",
        "removed_spans",
    )


def _find_candidate_passages(
    texts_df: DataFrame, gram: int, window: int, seed: int, stage: Stage
) -> DataFrame:
    """Return the passages around anchors shared by multiple documents, with each anchor's owner."""
    runs_df = stage(
        map_slices(
            texts_df, partial(_find_anchor_runs, gram, window, seed), _ANCHOR_RUN_SCHEMA
        )
    )
    owners_df = stage(
        runs_df.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("owner"),
            F.expr(
                f"min_by(int((origin + first) DIV {_SECTION_WORDS}), doc_id) AS section"
            ),
            F.max("doc_id").alias("latest"),
            collect_salts("doc_id"),
        )
        .where("owner < latest")
        .drop("latest")
    )
    candidate_runs_df = (
        join_summary(runs_df, owners_df, "anchor", spread_by="doc_id")
        .groupBy("doc_id", "origin")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first, windows, owner, section))) AS runs"
            )
        )
    )
    joined_df = texts_df.join(candidate_runs_df, ["doc_id", "origin"])
    return map_slices(joined_df, partial(_extract_passages, window), _PASSAGE_SCHEMA)


def _match_candidate_passages(
    passages_df: DataFrame,
    window: int,
    broadcast_bytes: int,
    query_bytes_per_task: int,
    stage: Stage,
) -> DataFrame:
    """Match each query passage against the automaton of its owner's reference shard."""
    shard_sizes_df = stage(
        passages_df.groupBy("owner").agg(
            F.expr("sum(octet_length(text)) FILTER (WHERE doc_id = owner) AS own"),
            F.expr("sum(octet_length(text)) FILTER (WHERE doc_id > owner) AS read"),
        )
    )
    hot_shards = (
        shard_sizes_df.where(f"own <= {broadcast_bytes}")
        .orderBy(F.expr("own / read"), "owner")
        .take(_MAX_BROADCAST_SHARDS)
    )
    cumulative_sizes = accumulate(shard.own for shard in hot_shards)
    broadcast_ids = [
        f"{shard.owner}L"
        for shard, size in zip(hot_shards, cumulative_sizes)
        if size <= broadcast_bytes
    ]
    is_broadcast = (
        f"owner IN ({', '.join(broadcast_ids)})" if broadcast_ids else "false"
    )

    automata = defaultdict(SuffixAutomaton)
    for passage in passages_df.where(f"{is_broadcast} AND doc_id = owner").collect():
        automata[passage.owner].add(bytes(passage.text).split())
    broadcast_automata = passages_df.sparkSession.sparkContext.broadcast(dict(automata))
    broadcast_results_df = passages_df.where(
        f"{is_broadcast} AND doc_id > owner"
    ).mapInArrow(
        lambda batches: _judge(window, broadcast_automata.value, batches),
        _MATCH_RESULT_SCHEMA,
    )

    replica_counts_df = shard_sizes_df.selectExpr(
        "owner", f"ceil(read / greatest(own, {query_bytes_per_task})) AS copies"
    )
    max_salt_expr = "coalesce(copies, 1) - 1"
    salt_expr = "pmod(xxhash64(doc_id, origin), coalesce(copies, 1))"
    shuffle_results_df = (
        passages_df.where(f"NOT {is_broadcast}")
        .join(stage(replica_counts_df.where("copies > 1")), "owner", "left")
        .selectExpr(
            "* EXCEPT (copies)",
            f"explode(if(doc_id = owner, sequence(0, {max_salt_expr}), array({salt_expr}))) AS copy",
        )
        .repartition("owner", "section", "copy")
        .sortWithinPartitions("owner", "section", "copy", "doc_id")
        .drop("copy")
        .mapInArrow(partial(_judge, window, {}), _MATCH_RESULT_SCHEMA)
    )
    results_df = stage(broadcast_results_df.unionByName(shuffle_results_df))
    broadcast_automata.destroy()
    return results_df


def _find_anchor_runs(
    gram: int, window: int, seed: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words.of(rows["text"])
    runs = find_anchor_runs(
        hash_ngrams(words.hashes(seed), gram), gram, words.offsets, window
    )
    source_keys = rows.select(["doc_id", "origin"]).take(runs.row)
    starts = runs.start - words.offsets[runs.row]
    return batch_from_columns(
        _ANCHOR_RUN_SCHEMA, runs.anchor, *source_keys.columns, starts, runs.count
    )


def _extract_passages(window: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Extract one passage for each group of adjacent anchor runs that belong to the same shard."""
    starts, window_counts, *shard_keys = (
        field.to_numpy() for field in rows["runs"].flatten().flatten()
    )
    row_indices = pc.list_parent_indices(rows["runs"]).to_numpy()
    group_offsets = run_offsets(
        row_indices, *shard_keys, starts - lengths_to_offsets(window_counts)[:-1]
    )
    row_indices, starts, *shard_keys = (
        column[group_offsets[:-1]] for column in (row_indices, starts, *shard_keys)
    )
    ends = starts + row_sums(window_counts, group_offsets) + window - 1
    words = [text.split() for text in rows["text"].to_pylist()]
    texts = [
        b" ".join(words[row][start:end])
        for row, start, end in zip(row_indices, starts, ends)
    ]
    origins = rows["origin"].to_numpy()[row_indices] + starts
    return batch_from_columns(
        _PASSAGE_SCHEMA, *shard_keys, rows["doc_id"].take(row_indices), origins, texts
    )


def _judge(
    window: int,
    broadcast: Mapping[int, SuffixAutomaton],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each query passage against its shard's automaton.

    Uses the broadcast automaton if there is one. Otherwise the automaton is built from the shard's
    reference passages, which must immediately precede its query passages.
    """
    automaton = SuffixAutomaton()
    building_shard = None
    for rows in iter_text_slices(batches):
        results = []
        for owner, section, doc_id, origin, text in zip(*rows.to_pydict().values()):
            if doc_id == owner:
                if building_shard != (owner, section):
                    automaton = SuffixAutomaton()
                automaton.add(text.split())
            else:
                for start, length, unmatched_text in _match_passage(
                    broadcast.get(owner, automaton), text, window
                ):
                    results.append((doc_id, origin + start, length, unmatched_text))
            building_shard = (owner, section) if doc_id == owner else None
        yield batch_from_rows(_MATCH_RESULT_SCHEMA, results)


def _match_passage(
    automaton: SuffixAutomaton, text: bytes, window: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(start, length, text)`` for each maximal run of matched or unmatched windows.

    The yielded text is ``None`` for matched runs.
    """
    words = text.split()
    is_match = np.array(automaton.matching_statistics(words)[window - 1 :]) >= window
    boundaries = run_offsets(is_match).tolist()
    for start, next_start in zip(boundaries, boundaries[1:]):
        end = next_start + window - 1
        yield start, end - start, (
            None if is_match[start] else b" ".join(words[start:end])
        )
