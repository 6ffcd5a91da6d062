"""Pseudonymize a corpus by replacing PII with consistent, unique surrogates."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    desc,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from ordermill.llm.batches import Batches, map_batches, split_text_batches
from ordermill.llm.personal_data import find_mentions
from ordermill.llm.surrogates import NAME_KINDS, propose, format_surrogate
from ordermill.operators.joins import skew_safe_join
from ordermill.sources.scratch import IterationCheckpointer, materialize, materialized

_MAX_ATTEMPTS = 200
_ENTITY_KEY_COLUMNS = ["kind", "value"]
_MENTION_SCHEMA = "content array<long>, place int, kind string, value string"
_REWRITTEN_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Return each row as a ``document`` struct with pseudonymized ``text``, plus its ``spans``.

    Names, email and IP addresses, secrets, and phone, card, account and social security numbers
    are replaced with synthetic values of the same gender, script and format. Across the corpus, all
    variants of an entity map to one surrogate and no two entities share one. Except for names, a
    surrogate never equals a real value in the corpus. Surrogates are derived from ``key``, so they
    are stable across runs unless a collision occurs. Each replaced span has a ``kind`` and its
    ``start`` and ``end`` in the new text, as zero-based code point offsets.

    Collision detection shuffles only the distinct entities, which are deleted from the scratch
    directory afterwards. Only the positions and attempt numbers of mentions that needed a retry
    are joined back to the texts.

    Null text stays null, and text without PII is unchanged regardless of length. Identical texts
    produce identical output. All rows are kept and IDs are not used. Empty input produces empty
    output. Other columns are passed through in ``document``, regardless of their names.
    """
    if not key:
        raise ValueError("the key must not be empty")
    content_hash = array(xxhash64("text"), F.hash("text")).alias("content")
    texts = documents.select(content_hash, make_valid_utf8("text").alias("text"))
    with materialized(
        map_batches(texts, _extract_mentions, _MENTION_SCHEMA)
    ) as mentions:
        checkpointer = IterationCheckpointer()
        retried = _resolve_surrogate_collisions(
            mentions.select(_ENTITY_KEY_COLUMNS).distinct(), key, checkpointer
        ).filter("attempt > 0")
        attempts = materialize(
            skew_safe_join(mentions, retried, _ENTITY_KEY_COLUMNS)
            .groupBy("content")
            .agg(collect_set(array("place", "attempt")).alias("attempts"))
        )
        checkpointer.close()

    rewrite_udf = arrow_udf(
        lambda texts, attempts: _rewrite_texts(key, texts, attempts), _REWRITTEN_SCHEMA
    )
    rows = documents.select(struct("*").alias("document"), content_hash)
    with_attempts = rows.join(attempts, "content", "left")
    rewritten = rewrite_udf(make_valid_utf8("document.text"), "attempts")
    return with_attempts.select("document", rewritten.alias("new")).select(
        col("document").withField("text", col("new.text")).alias("document"),
        "new.spans",
    )


def _resolve_surrogate_collisions(
    entities: DataFrame, key: bytes, checkpointer: IterationCheckpointer
) -> DataFrame:
    """Find the first ``attempt`` that gives each entity an available surrogate.

    On a collision, real values take priority, then already assigned surrogates, then the entity
    with the smallest value. A name may map to another person's real name, but never to itself.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = kinds.to_pylist(), values.to_pylist(), attempts.to_pylist()
        return pa.array(map(partial(propose, key), *columns), pa.string())

    surrogate = generate_candidates("kind", "value", "attempt")
    priority_window = Window.partitionBy("kind", "surrogate").orderBy(
        desc("is_settled"), "value"
    )
    candidates = entities.selectExpr("*", "0 AS attempt").withColumn(
        "surrogate", surrogate
    )
    reserved = entities.filter(~col("kind").isin(*NAME_KINDS))
    resolved = reserved.selectExpr(
        "*", "-1 AS attempt", "value AS surrogate", "true AS is_settled"
    )
    for _ in range(_MAX_ATTEMPTS):
        candidates = resolved.unionByName(
            candidates.withColumn("is_settled", lit(False))
        )
        is_accepted = (row_number().over(priority_window) == 1) & (
            col("surrogate") != col("value")
        )
        observation = Observation()
        candidates = checkpointer.materialize(
            candidates.withColumn(
                "is_settled", col("is_settled") | is_accepted
            ).observe(observation, expr("count_if(NOT is_settled) AS collisions"))
        )
        if not observation.get["collisions"]:
            return candidates.select(*_ENTITY_KEY_COLUMNS, "attempt")
        resolved = candidates.filter("is_settled")
        unresolved = candidates.filter("NOT is_settled").selectExpr(
            *_ENTITY_KEY_COLUMNS, "attempt + 1 AS attempt"
        )
        candidates = unresolved.withColumn("surrogate", surrogate)
    raise RuntimeError("the corpus leaves too few unused values to serve as surrogates")


def _extract_mentions(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        mentions = [
            (row, position, mention.kind, mention.value)
            for row, text in enumerate(batch["text"].to_pylist())
            for position, mention in enumerate(find_mentions(text or ""))
        ]
        if mentions:
            rows, positions, kinds, values = map(list, zip(*mentions, strict=True))
            columns = [
                batch["content"].take(rows),
                pa.array(positions, pa.int32()),
                kinds,
                values,
            ]
            yield pa.record_batch(columns, ["content", "place", *_ENTITY_KEY_COLUMNS])


def _rewrite_texts(key: bytes, texts: pa.Array, attempts: pa.Array) -> pa.Array:
    new_texts, spans = [], []
    for batch in split_text_batches(
        [pa.record_batch({"text": texts, "attempts": attempts})]
    ):
        rows = batch.to_pylist()
        results = [
            _replace_mentions(key, row["text"], dict(row["attempts"] or []))
            for row in rows
        ]
        new_texts.append(pa.array([text for text, _ in results], texts.type))
        spans += [row_spans for _, row_spans in results]
    columns = [
        pa.chunked_array(new_texts, texts.type).combine_chunks(),
        pa.array(spans, _SPANS_ARROW_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "spans"])


def _replace_mentions(
    key: bytes, text: str | None, attempts: dict[int, int]
) -> tuple[str | None, list]:
    if text is None:
        return None, []
    parts = []
    spans = []
    read_offset = 0
    write_offset = 0
    for position, mention in enumerate(find_mentions(text)):
        surrogate = propose(key, mention.kind, mention.value, attempts.get(position, 0))
        replacement = format_surrogate(
            mention.kind, surrogate, text[mention.start : mention.end]
        )
        start = write_offset + mention.start - read_offset
        parts += [text[read_offset : mention.start], replacement]
        read_offset = mention.end
        write_offset = start + len(replacement)
        spans.append((start, write_offset, mention.kind))
    return "".join([*parts, text[read_offset:]]), spans
