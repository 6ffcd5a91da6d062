"""Store a corpus as a single stream of token ids, split into Re-Pair-compressed shards.

A store is a directory with two Parquet tables::

    shards/  one row per shard: its offset, its documents, and its bit-packed grammar
    parts/   one row per write task: the stream offset at which its shards begin

``parts`` is written last, so its presence marks the store as complete. Both tables use Spark's
commit protocol, which makes task retries safe and lets the store work on any file system.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)

from ordermill.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    split_text_batches,
)
from ordermill.llm.corpus import select_id_and_text
from ordermill.llm.grammar import Grammar, pack_bits, unpack_bits
from ordermill.llm.tokens import encoder_for, broadcast_tokenizer

_SHARD_SCHEMA = (
    "part long, part_offset long, n_tokens long, "
    "first_doc_id long, last_doc_id long, doc_ids array<long>, doc_lengths binary, "
    "terminals long, rules binary, expansion_lengths binary, sequence binary"
)
_PART_SCHEMA = "part long, part_start long"
# Each row is about 1 MB. Small row groups limit reader memory and let readers skip shards.
_SHARD_FILE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}

_Document = tuple[int | None, np.ndarray]


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids in ``doc_id`` order.

    A shard is flushed once it holds at least ``shard_tokens`` tokens; documents are never split.
    Null or empty text is encoded as just ``end_id``. Null ids sort last, and rows with duplicate
    ids are all stored, ordered by a hash of their text. Empty input produces an empty store. Other
    columns are ignored. ``path`` must not already contain a store.
    """
    spark = documents.sparkSession
    sort_keys = [asc_nulls_last("doc_id"), col("tie")]
    sorted_documents = (
        select_id_and_text(documents)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )
    encode_partition = partial(
        _encode_shards, broadcast_tokenizer(spark, tokenizer_path), end_id, shard_tokens
    )
    shards = map_batches(sorted_documents, encode_partition, _SHARD_SCHEMA)
    shards.write.options(**_SHARD_FILE_OPTIONS).parquet(f"{path}/shards")

    written_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes = dict(sorted(written_shards.groupBy("part").sum("n_tokens").collect()))
    part_starts = lengths_to_offsets(np.array(list(part_sizes.values()), np.int64))[:-1]
    parts = pa.table(
        {"part": pa.array(list(part_sizes), "int64"), "part_start": part_starts}
    )
    spark.createDataFrame(parts).coalesce(1).write.parquet(f"{path}/parts")


def read_documents(
    spark: SparkSession, path: str, only: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers and include the end id. Pass a contiguous
    range of document ids as ``only`` to read those documents without decoding other shards.
    """
    shards = _read_shards(spark, path)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if only is None:
        return map_batches(shards, _decode_documents, schema)
    shards = shards.filter(
        f"last_doc_id >= {only.start}L AND first_doc_id <= {only.stop - 1}L"
    )
    documents = map_batches(shards, _decode_documents, schema)
    return documents.filter(col("doc_id").between(only.start, only.stop - 1))


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    Only grammar rules that overlap the range are expanded. Offsets outside the stream are ignored.
    """
    parts = _read_parts(spark, path).filter(col("part_start") < stop)
    first_part, last_part = parts.selectExpr(
        f"max(if(part_start <= {start}, part, 0))", "max(part)"
    ).head()
    overlapping_shards = _read_shards(spark, path).filter(
        col("part").between(first_part or 0, last_part or 0)
        & expr(f"greatest(start, {start}) < least(start + n_tokens, {stop})")
    )
    return map_batches(
        overlapping_shards,
        partial(_decode_range, start, stop),
        "start long, ids binary",
    )


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    # Safe to broadcast: the parts table has at most one row per shuffle partition.
    joined = shards.join(broadcast(_read_parts(spark, path)), "part")
    return joined.withColumn("start", col("part_start") + col("part_offset"))


def _encode_shards(
    tokenizer: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    part = 0
    part_offset = 0
    buffer = []
    buffered_tokens = 0
    for chunk in split_text_batches(batches):
        part = chunk["part"][0].as_py()
        token_ids, offsets = encoder_for(tokenizer.value).encode(chunk["text"], end_id)
        for document in zip(
            chunk["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
        ):
            buffer.append(document)
            buffered_tokens += len(document[1])
            if buffered_tokens >= shard_tokens:
                yield _build_shard_row(part, part_offset, buffer)
                part_offset = part_offset + buffered_tokens
                buffer = []
                buffered_tokens = 0
    if buffer:
        yield _build_shard_row(part, part_offset, buffer)


def _build_shard_row(
    part: int, part_offset: int, documents: Iterable[_Document]
) -> pa.RecordBatch:
    doc_ids, token_arrays = zip(*documents, strict=True)
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    lengths = np.array([len(token_ids) for token_ids in token_arrays])
    grammar = Grammar.compress(np.concatenate(token_arrays))
    return pa.record_batch(
        {
            "part": [part],
            "part_offset": [part_offset],
            "n_tokens": [int(lengths.sum())],
            "first_doc_id": pa.array(non_null_ids[:1] or [None], pa.int64()),
            "last_doc_id": pa.array(non_null_ids[-1:] or [None], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [pack_bits(lengths)],
            "terminals": [grammar.terminals],
            "rules": [pack_bits(grammar.rules)],
            "expansion_lengths": [pack_bits(grammar.expansion_lengths)],
            "sequence": [pack_bits(grammar.sequence)],
        }
    )


def _deserialize_grammars(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            rules = unpack_bits(shard["rules"]).reshape(-1, 2)
            lengths = unpack_bits(shard["expansion_lengths"]).astype(np.int64)
            yield shard, Grammar(
                shard["terminals"], rules, lengths, unpack_bits(shard["sequence"])
            )


def _decode_documents(batches: Batches) -> Batches:
    for shard, grammar in _deserialize_grammars(batches):
        offsets = lengths_to_offsets(unpack_bits(shard["doc_lengths"]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(grammar.expand(0, shard["n_tokens"]), offsets),
            }
        )


def _decode_range(start: int, stop: int, batches: Batches) -> Batches:
    for shard, grammar in _deserialize_grammars(batches):
        local_start = max(start - shard["start"], 0)
        local_stop = min(stop - shard["start"], shard["n_tokens"])
        token_bytes = grammar.expand(local_start, local_stop).tobytes()
        yield pa.record_batch(
            {"start": [shard["start"] + local_start], "ids": [token_bytes]}
        )
