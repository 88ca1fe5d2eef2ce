"""Bin packing of document pieces into training sequences: pair up large pieces, then fill the gaps with small ones.

At most two pieces above a third of the capacity fit into one sequence, so packing them is a matching problem: the
longest remaining piece is paired with the longest one that still fits. Smaller pieces are then placed by best-fit
decreasing: longest first, each into the smallest gap that fits.

Pieces of equal length are interchangeable, so the plan is built from a histogram of lengths. Its size depends on the
capacity rather than the corpus, and it matches the result of packing the pieces one by one. Spark ranks the pieces
within each length and joins them to their placements.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from barloom.llm.frames import with_hash_rank, stored
from barloom.session import broadcast_if_small


class Placement(NamedTuple):
    """Assigns pieces of one ``length``, starting at ``first_rank``, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the placements for ``counts[length]`` pieces of each length."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    remaining = dict(counts)
    plan: list[Placement] = []
    # Runs of consecutive sequences with equal free space, as (free space, first sequence, count), in ascending order.
    gaps: list[tuple[int, int, int]] = []
    next_sequence = 0

    def place(
        length: int,
        free_space: int,
        first: int,
        n_sequences: int,
        per_sequence: int = 1,
    ) -> int:
        plan.append(
            Placement(
                length,
                counts[length] - remaining[length],
                first,
                n_sequences,
                per_sequence,
                capacity - free_space,
            )
        )
        remaining[length] -= n_sequences * per_sequence
        return free_space - length * per_sequence

    large_lengths = sorted(
        length for length in counts if 3 * length > capacity and counts[length]
    )
    while large_lengths:
        longest = large_lengths[-1]
        n_candidates = (
            len(large_lengths) if remaining[longest] > 1 else len(large_lengths) - 1
        )
        n_fitting = bisect_right(large_lengths, capacity - longest, hi=n_candidates)
        lengths = [longest, large_lengths[n_fitting - 1]] if n_fitting else [longest]
        n_sequences, free_space = (
            min(remaining[length] // lengths.count(length) for length in lengths),
            capacity,
        )
        for length in lengths:
            free_space = place(length, free_space, next_sequence, n_sequences)
            if not remaining[length]:
                large_lengths.remove(length)
        insort(gaps, (free_space, next_sequence, n_sequences))
        next_sequence += n_sequences

    for length in sorted(counts, reverse=True):
        while remaining[length]:
            best_fit = bisect_left(gaps, (length,))
            if best_fit < len(gaps):
                free_space, first, available = gaps.pop(best_fit)
            else:
                free_space, first, available = (
                    capacity,
                    next_sequence,
                    -(-remaining[length] // (capacity // length)),
                )
                next_sequence += available
            # A gap remains the best fit as it shrinks, so fill it as far as possible before moving to the next one.
            per_sequence = min(free_space // length, remaining[length])
            n_sequences = min(available, remaining[length] // per_sequence)
            insort(
                gaps,
                (
                    place(length, free_space, first, n_sequences, per_sequence),
                    first,
                    n_sequences,
                ),
            )
            if n_sequences < available:
                insort(gaps, (free_space, first + n_sequences, available - n_sequences))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based and have no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``, as returned by ``tokenize_documents``. Other columns are
    passed through, so drop ``ids`` if only the layout is needed; existing ``sequence_id`` and ``offset`` columns are
    replaced. Pieces of equal length are ordered by hash, duplicate rows are each placed once, and pieces with a zero
    or null length are dropped. A piece longer than ``capacity`` raises an error. Empty input returns no rows.
    """
    pieces = stored(pieces.where("length > 0").drop("sequence_id", "offset"), "pieces")
    plan = plan_packing(
        dict(pieces.groupBy("length").agg(count("*")).collect()), capacity
    )
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    placements = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in plan], schema)
    )

    rows = pieces.select("length", "doc_id", "piece", struct("*").alias("given"))
    return (
        with_hash_rank(rows, "length", ["doc_id", "piece"], "rank")
        .join(broadcast_if_small(placements), "length")
        .where("rank >= first_rank AND rank < first_rank + sequences * each")
        .selectExpr(
            "given.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def build_packed_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output to one row per sequence: ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("parts.doc_id AS doc_ids"),
            expr("parts.offset AS offsets"),
        )
    )
