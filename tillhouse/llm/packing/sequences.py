"""Sequence packing with iterative repacking and a lower-bound optimality check.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A partition whose sequence
count equals its lower bound is *certified* optimal and is final. The others keep their full sequences; partially filled
sequences are shuffled intact into new partitions and repacked. A new packing is accepted only if it uses fewer
sequences.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.packing.bins import best_fit_decreasing, bin_count_lower_bound
from tillhouse.operators.combine import union_all
from tillhouse.sources.storage import materialize

# Each partition can leave one sequence underfilled, so use the largest size that a task can pack in about a second.
PIECES_PER_PARTITION = 50_000

_PLACEMENT_COLUMNS = {
    "sequence_id": "bigint",
    "offset": "bigint",
    "certified": "boolean",
    "unsettled": "boolean",
}


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    max_exchanges: int = 3,
    pieces_per_partition: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding ``sequence_id``, ``offset`` and ``certified``.

    Pieces are keyed by ``doc_id`` and ``piece``. Offsets are contiguous from 0. ``certified`` means that the piece's
    partition provably uses the minimum number of sequences. Repacking stops after ``max_exchanges`` passes, or once a
    pass saves no sequences. Ties on length are broken by id, so the result is deterministic. Other columns pass through
    unless they share a name with an added column; omit the token ids, which ``assemble_sequences`` joins back. Empty
    input returns no rows.
    """
    null_placements = {
        name: F.lit(None).cast(dtype) for name, dtype in _PLACEMENT_COLUMNS.items()
    }
    pending = materialize(pieces).withColumns(null_placements)
    num_pending, num_invalid = pending.agg(
        F.count("*"), F.count_if(~F.nvl("length", F.lit(0)).between(1, capacity))
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length from 1 to {capacity}"
        )

    finalised, prev_num_sequences = [], None
    for exchange in range(max_exchanges + 1):
        num_partitions = max(math.ceil(num_pending / pieces_per_partition), 1)
        shuffle_key = (
            F.xxhash64("sequence_id", F.lit(exchange))
            if exchange
            else F.xxhash64("doc_id", "piece")
        )
        packed = _pack_partitions(
            pending, F.pmod(shuffle_key, F.lit(num_partitions)), exchange, capacity
        )
        finalised.append(packed.filter("NOT unsettled"))
        pending = packed.filter("unsettled")

        is_first_piece = F.col("offset") == 0
        counts = packed.agg(
            F.count_if("unsettled"),
            F.count_if(is_first_piece),
            F.count_if(is_first_piece & F.col("unsettled")),
        )
        num_pending, num_sequences, num_pending_sequences = counts.first()
        if (
            num_pending == 0
            or num_partitions == 1
            or num_sequences == prev_num_sequences
        ):
            break
        prev_num_sequences = num_pending_sequences
    return union_all([*finalised, pending]).drop("unsettled")


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each sequence's ``sequence_id``, concatenated ``ids`` and piece start ``offsets`` for attention masks."""
    positions = placements.select("doc_id", "piece", "sequence_id", "offset")
    joined = positions.join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )
    grouped = joined.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _pack_partitions(
    pieces: DataFrame, partition_id: Column, exchange: int, capacity: int
) -> DataFrame:
    repack = partial(_repack, exchange, capacity)
    return materialize(
        pieces.groupBy(partition_id).applyInArrow(
            lambda key, table: repack(key, table), pieces.schema
        )
    )


def _repack(exchange: int, capacity: int, key: tuple, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    lengths = pieces["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    sequence_ids = exchange << 56 | key[0].as_py() << 28 | bins
    if exchange and len(pieces["sequence_id"].unique()) <= bins.max() + 1:
        sequence_ids = pieces["sequence_id"].to_numpy()
        offsets = pieces["offset"].to_numpy()
        bins = np.unique(sequence_ids, return_inverse=True)[1]

    bin_loads = np.bincount(bins, lengths)
    certified = np.full(
        len(lengths), len(bin_loads) == bin_count_lower_bound(lengths, capacity)
    )
    for name, values in zip(
        _PLACEMENT_COLUMNS,
        (sequence_ids, offsets, certified, ~certified & (bin_loads[bins] < capacity)),
    ):
        pieces = pieces.set_column(
            pieces.column_names.index(name), name, pa.array(values)
        )
    return pieces
