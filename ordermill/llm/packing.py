"""Pack documents into fixed-length training sequences with little padding."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    rpad,
    struct,
    when,
)

from ordermill.llm.batches import (
    Batches,
    to_binary_array,
    get_byte_view,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_text_batches,
)
from ordermill.llm.corpus import select_id_and_text
from ordermill.llm.packing_plan import Slot, plan_layouts, plan_slots
from ordermill.llm.tokens import ID_TYPE, encoder_for, broadcast_tokenizer
from ordermill.operators.joins import as_lookup
from ordermill.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "size long, part long, rank_in_part long"
)


def pack_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    grain: int = 4,
    max_gap: int | None = None,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Each document is encoded as its token IDs followed by ``end_id``. Documents longer than
    ``window`` are split into full windows plus a remainder. Each output row has ``doc_id``,
    ``start`` within the document, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within
    the sequence and ``ids`` (little-endian uint32). Sequence IDs and offsets are zero-based and
    leave no gaps.

    The packing plan is built from a global histogram of piece sizes, measured in units of
    ``grain`` tokens. Pieces of the same size fill the planned slots in read order, so no single
    task has to collect them, even if the size distribution is skewed.

    Some length distributions pack poorly, such as many pieces just over half a window. If
    ``max_gap`` is set, additional pieces are split to fill gaps larger than ``max_gap`` tokens,
    until those gaps total less than one window.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including rows with null
    or duplicate IDs. Empty input produces empty output. Other columns are ignored.
    """
    if window <= 0 or grain <= 0 or window % grain:
        raise ValueError("the window must be a positive multiple of the grain")
    if max_gap is not None and max_gap < 0:
        raise ValueError("the greatest gap must not be negative")
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    # Store token IDs in the smallest dtype that fits the vocabulary until they are packed.
    narrow = np.min_scalar_type(
        max(encoder_for(tokenizer.value).vocabulary_size - 1, end_id)
    )
    tokenize = partial(_tokenize_and_split, tokenizer, end_id, window, grain, narrow)
    pieces = materialize(
        map_batches(select_id_and_text(documents), tokenize, _PIECE_SCHEMA)
    )

    size_window = Window.partitionBy("size").orderBy("part")
    counts = materialize(
        pieces.groupBy("size", "part")
        .count()
        .withColumn("earlier", F.sum("count").over(size_window) - col("count"))
    )
    histogram = np.zeros(window // grain + 1, np.int64)
    for size, count in counts.groupBy("size").sum("count").collect():
        histogram[size] = count
    allowed_gap = window if max_gap is None else max_gap
    slots = plan_slots(plan_layouts(histogram), window // grain, allowed_gap // grain)

    ranked = pieces.join(as_lookup(counts), ["size", "part"])
    ranked = ranked.withColumn("rank", expr("earlier + rank_in_part"))
    assigned = _assign_to_sequences(ranked, slots, grain, narrow.itemsize)
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("length").over(sequence_window) - col("length")
    upcast_udf = arrow_udf(lambda ids: _upcast_token_ids(ids, narrow), "binary")
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    return assigned.withColumn("offset", offset).select(
        *columns, upcast_udf("ids").alias("ids")
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Aggregate ``pack_pieces`` output into one row per ``sequence_id`` without another shuffle.

    ``ids`` is padded to ``window`` tokens unless ``length`` is a power of two, which can be batched
    without padding. ``doc_ids`` and ``offsets`` mark piece boundaries for attention masking.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(ids, window * ID_TYPE.itemsize, lit(ID_TYPE.type(pad_id).tobytes()))
    return sequences.select(
        "sequence_id",
        "length",
        when(bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _tokenize_and_split(
    tokenizer: Broadcast,
    end_id: int,
    window: int,
    grain: int,
    narrow: np.dtype,
    batches: Batches,
) -> Batches:
    size_counts = Counter()
    for batch in split_text_batches(batches):
        ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // window))
        row_indices = offsets_to_row_indices(piece_offsets)
        doc_tokens = np.diff(offsets)[row_indices]
        starts = (np.arange(len(row_indices)) - piece_offsets[row_indices]) * window
        lengths = np.minimum(doc_tokens - starts, window)
        sizes, ranks = -(-lengths // grain), []
        for size in sizes.tolist():
            ranks.append(size_counts[size])
            size_counts[size] += 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens,
                "ids": to_binary_array(ids.astype(narrow), lengths_to_offsets(lengths)),
                "size": sizes,
                "part": np.full(len(row_indices), TaskContext.get().partitionId()),
                "rank_in_part": ranks,
            }
        )


def _assign_to_sequences(
    pieces: DataFrame, slots: list[Slot], grain: int, id_bytes: int
) -> DataFrame:
    """Assign ``sequence_id`` by size and ``rank``, splitting pieces that span several sequences."""
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    slots_df = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), list(Slot._fields))
    )
    sequence_indices = "sequence((low - origin) div room, (high - 1 - origin) div room)"
    slice_start = f"(greatest(low, origin + turn * room) - rank * size) * {grain}"
    slice_end = f"(least(high, origin + (turn + 1) * room) - rank * size) * {grain}"
    sliced_ids = (
        f"substring(ids, int(skipped * {id_bytes} + 1), int(length * {id_bytes}))"
    )
    # Safe to broadcast: the number of layouts, and hence slots, is bounded by the number of sizes.
    return (
        pieces.join(broadcast(slots_df), "size")
        .withColumn("low", expr("greatest(rank * size, first)"))
        .withColumn("high", expr("least((rank + 1) * size, end)"))
        .filter("low < high")
        .withColumn("turn", explode(expr(sequence_indices)))
        .withColumn("sequence_id", expr("first_sequence + turn"))
        .withColumn("skipped", expr(slice_start))
        .withColumn("start", expr("start + skipped"))
        .withColumn("length", expr(f"least(length, {slice_end}) - skipped"))
        .withColumn("ids", expr(sliced_ids))
    )


def _upcast_token_ids(ids: pa.Array, narrow: np.dtype) -> pa.Array:
    data, offsets = get_byte_view(ids)
    return to_binary_array(
        data.view(narrow).astype(ID_TYPE), offsets // narrow.itemsize
    )
