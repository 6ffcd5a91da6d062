"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The target and background models differ only in their counts. Both are bigram models with absolute
discounting over a shared vocabulary of the tokens that occur at least twice in either corpus::

    P(w | h) = discounted(h, w) / count(h) + backoff(h) * P(w)

``discounted`` is the bigram count minus the discount, or 0 for a bigram seen only once. ``backoff``
is the remaining probability mass, and P(w) is the add-one smoothed unigram probability.

The vocabulary and bigram tables grow with the corpus, so they stay distributed and only their most
frequent entries are broadcast. Documents are counted and scored in blocks, and each block
deduplicates its remaining words and bigrams before looking up their counts.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    greatest,
    inline,
    row_number,
)

from ordermill.llm.batches import find_sorted
from ordermill.llm.parcels import (
    choose_bucket_count,
    look_up_packed_keys,
    pack_by_bucket,
    argsort_by_bucket,
    unpack_rows,
)
from ordermill.llm.word_blocks import (
    HEAD_PAIRS,
    OUTSIDE_PAIRS,
    WORDS,
    VocabularyEncoder,
    get_response_values,
    materialize_token_blocks,
)
from ordermill.llm.words import BOUNDARY, RESERVED_IDS, UNKNOWN
from ordermill.operators.partitioning import get_shuffle_partition_count
from ordermill.sources.scratch import materialize, materialized, short_lived_shuffles

MODELS = ("target", "background")

# Below this count, words map to the unknown token and bigrams back off to unigrams.
_MIN_COUNT = 2
# Two word ids must fit in a 63-bit bigram key.
_MAX_IDS = isqrt(2**63 - 1)
_PAIR_SCHEMA = "pair long, target long, background long"
# Total and distinct counts of the retained bigrams that start with a given word.
_HISTORY_AGGREGATES = {
    **{f"covered_{model}": f"sum({model})" for model in MODELS},
    **{f"followers_{model}": f"count_if({model} > 0)" for model in MODELS},
}
_WORD_COUNT_COLUMNS = (*MODELS, *_HISTORY_AGGREGATES)


@dataclass(frozen=True)
class MatchedModels:
    """Target and background bigram models with a shared vocabulary.

    Attributes:
        head: Hashes of the broadcast words, whose ids follow the reserved ids.
        head_counts: One row per count column of ``tail``, and one column per reserved or head id.
        tail: The ``hash`` and ``id`` of every other word and, per model, its unigram count and the
            total and distinct counts of the retained bigrams that start with it.
        pairs: The ``target`` and ``background`` counts (0 if pruned) for each bigram key ``pair``,
            encoded as ``history * stride + word``.
        stride: Exclusive upper bound on word ids.
        tokens: Number of training tokens per model.
        size: Vocabulary size, including the unknown and end-of-text tokens.
        discount: Amount subtracted from each retained bigram count.
    """

    head: np.ndarray
    head_counts: np.ndarray
    tail: DataFrame
    pairs: DataFrame
    stride: int
    tokens: np.ndarray
    size: int
    discount: float


def train_models(
    target_df: DataFrame,
    background_df: DataFrame,
    broadcast_words: int = 500_000,
    discount: float = 0.7,
) -> MatchedModels:
    """Train the target and background models on every token of their corpora.

    Tokens are unnormalized words, runs of punctuation, and an end-of-text marker. The vocabulary
    contains the tokens that occur at least twice in either corpus; all others count as the unknown
    token in both models. At most ``broadcast_words`` entries are broadcast and the rest are looked
    up, which does not affect the result. An empty corpus produces a uniform model.
    """
    spark = target_df.sparkSession
    with short_lived_shuffles(spark), materialize_token_blocks(
        target_df, background_df
    ) as blocks:
        with materialized(_build_vocabulary(blocks)) as vocabulary:
            head_table, tail = _split_vocabulary(vocabulary, broadcast_words)
            tail = materialize(tail)
        head = head_table["hash"].to_numpy()
        first_tail_id = len(head_table) + RESERVED_IDS
        sum_exprs = [f"sum({model})" for model in MODELS]
        n_tail, max_tail_id, *tail_totals = _collect_totals(
            tail, "count(*)", "max(id)", *sum_exprs
        )
        stride = max(first_tail_id, max_tail_id + 1)
        if stride > _MAX_IDS:
            raise ValueError(
                f"the vocabulary needs {stride} ids, and at most {_MAX_IDS} fit"
            )
        bigrams = materialize(
            _count_pairs(blocks, head, tail.select("hash", "id"), stride)
        )
        corpus_sizes = blocks.groupBy("corpus").agg(
            F.sum("n_tokens"), F.sum(F.size("doc_ids"))
        )
        token_totals = np.zeros(len(MODELS), np.int64)
        head_counts = np.zeros((len(_WORD_COUNT_COLUMNS), first_tail_id), np.int64)
        unigram_counts, history_counts = np.split(head_counts, [len(MODELS)])
        for corpus, n_tokens, n_docs in corpus_sizes.collect():
            token_totals[corpus], unigram_counts[corpus, BOUNDARY] = n_tokens, n_docs

    unigram_counts[:, RESERVED_IDS:] = [
        head_table[model].to_numpy() for model in MODELS
    ]
    unigram_counts[:, UNKNOWN] = token_totals - unigram_counts.sum(axis=1) - tail_totals
    history_stats = bigrams.groupBy(expr(f"pair div {stride}").alias("id")).agg(
        *[expr(agg_expr).alias(name) for name, agg_expr in _HISTORY_AGGREGATES.items()]
    )
    with short_lived_shuffles(spark), materialized(history_stats) as history_stats:
        head_stats = history_stats.filter(col("id") < first_tail_id).toArrow()
        history_counts[:, head_stats["id"].to_numpy()] = [
            head_stats[name].to_numpy() for name in _HISTORY_AGGREGATES
        ]
        tail_stats = tail.unionByName(
            history_stats.filter(col("id") >= first_tail_id), allowMissingColumns=True
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("hash", *_WORD_COUNT_COLUMNS)]
        tail = materialize(tail_stats.fillna(0).groupBy("id").agg(*sum_exprs))
    return MatchedModels(
        head,
        head_counts,
        tail,
        bigrams,
        stride,
        token_totals,
        first_tail_id + n_tail,
        discount,
    )


def score_documents(
    documents: DataFrame, models: MatchedModels, broadcast_pairs: int = 4_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token. The score is the target loss minus the background loss, so lower
    scores mean greater similarity to the target. Bigrams that account for more than
    ``1 / broadcast_pairs`` of all tokens are broadcast, which limits their number to
    ``broadcast_pairs``. The rest are looked up at most once per block, so none becomes a hot key.

    Null or blank text has only the end-of-text token, and long text is not truncated. Every row is
    scored, including duplicates and rows with a null id. Empty input produces an empty result.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    tail = models.tail.select("hash", "id", *_WORD_COUNT_COLUMNS)
    is_common = expr("target + background") > int(models.tokens.sum()) / max(
        broadcast_pairs, 1
    )
    common_bigrams = models.pairs.filter(is_common).toArrow()
    rare_bigrams = models.pairs.filter(~is_common)
    common_keys, *counts = (
        column.to_numpy() for column in common_bigrams.sort_by("pair").columns
    )
    counts = np.pad(counts, [(0, 0), (0, 1)])
    unigram_totals = models.tokens + models.size
    scorer = spark.sparkContext.broadcast(
        _Scorer(
            models.head_counts, common_keys, counts, unigram_totals, models.discount
        )
    )
    with short_lived_shuffles(spark), materialize_token_blocks(documents) as blocks:
        encoder, n_buckets = _plan_numbering_and_buckets(
            blocks, models.head, tail, models.stride, models.pairs.count()
        )
        with materialized(encoder.ask_tail(blocks, tail)) as word_responses:
            requests = encoder.send_pairs(
                blocks, word_responses, lambda keys: scorer.value.ask(n_buckets, keys)
            )
            with materialized(
                look_up_packed_keys(requests, rare_bigrams, n_buckets)
            ) as responses:
                responses = word_responses.union(responses).groupBy("block")
                cogrouped = blocks.drop("uses").groupBy("block").cogroup(responses)
                losses = cogrouped.applyInArrow(
                    lambda block, responses: scorer.value.losses(
                        encoder, n_buckets, block, responses
                    ),
                    "doc_id long, n_tokens long, target_loss double, background_loss double",
                )
                losses = materialize(losses)
    return losses.withColumn("score", expr("target_loss - background_loss"))


@dataclass(frozen=True)
class _Scorer:
    """Broadcast model state. ``counts`` has a column per ``common`` bigram, then a zero column."""

    head_counts: np.ndarray
    common: np.ndarray
    counts: np.ndarray
    unigram_totals: np.ndarray
    discount: float

    def ask(self, n_buckets: int, keys: np.ndarray) -> pa.RecordBatch:
        """Build bucketed lookup requests for the distinct bigrams that are not broadcast."""
        keys = np.sort(keys)
        unique_keys = keys[np.diff(keys, prepend=-1) > 0]
        return pack_by_bucket(
            n_buckets,
            unique_keys[find_sorted(self.common, unique_keys) == len(self.common)],
        )

    def losses(
        self,
        encoder: VocabularyEncoder,
        n_buckets: int,
        block: pa.Table,
        responses: pa.Table,
    ) -> pa.Table:
        """Compute per-document losses for a block from its word and bigram lookup responses."""
        bigrams, request_types = encoder.pairs(block)
        tail_values = get_response_values(WORDS, responses, encoder.width)
        tail_values[1:, tail_values[0] == UNKNOWN] = self.head_counts[:, [UNKNOWN]]
        keys = encoder.keys(bigrams, tail_values[0])
        counts = np.empty((len(MODELS), len(request_types)))
        for request_type in (HEAD_PAIRS, OUTSIDE_PAIRS):
            mask = request_types == request_type
            response_counts = get_response_values(request_type, responses, len(MODELS))
            counts[:, mask] = self._pair_counts(n_buckets, keys[mask], response_counts)

        history, word = bigrams
        doc_starts = np.flatnonzero(history == BOUNDARY)
        n_tokens = np.diff(doc_starts, append=len(history))
        columns = {"doc_id": block["doc_ids"][0].values, "n_tokens": n_tokens}
        for model_index, model in enumerate(MODELS):
            model_rows = slice(model_index, None, len(MODELS))
            unigram_counts, retained_totals, n_followers = np.hstack(
                [self.head_counts[model_rows], tail_values[1:][model_rows]]
            )
            history_counts = np.maximum(unigram_counts, 1)
            unigram_probs = (unigram_counts + 1) / self.unigram_totals[model_index]
            backoff_mass = (
                history_counts - retained_totals + self.discount * n_followers
            )
            discounted = np.where(
                counts[model_index] > 0, counts[model_index] - self.discount, 0
            )
            token_losses = np.log2(
                history_counts.take(history)
                / (discounted + backoff_mass.take(history) * unigram_probs.take(word))
            )
            columns[f"{model}_loss"] = (
                np.add.reduceat(token_losses, doc_starts) / n_tokens
            )
        return pa.table(columns)

    def _pair_counts(
        self, n_buckets: int, keys: np.ndarray, response_counts: np.ndarray
    ) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        common_indices = find_sorted(self.common, unique_keys)
        counts = self.counts.take(common_indices, axis=1)
        requested = np.flatnonzero(common_indices == len(self.common))
        counts[:, requested[argsort_by_bucket(n_buckets, unique_keys[requested])]] = (
            response_counts
        )
        return counts.take(inverse, axis=1)


def _build_vocabulary(blocks: DataFrame) -> DataFrame:
    words = blocks.select("corpus", inline(arrays_zip("words", "uses")))
    sum_exprs = [
        expr(f"sum(if(corpus = {n}, uses, 0)) AS {model}")
        for n, model in enumerate(MODELS)
    ]
    counts = words.groupBy(col("words").alias("hash")).agg(*sum_exprs)
    return counts.filter(greatest(*MODELS) >= _MIN_COUNT)


def _split_vocabulary(
    vocabulary: DataFrame, max_head_size: int
) -> tuple[pa.Table, DataFrame]:
    """Split the vocabulary by frequency into a broadcast head and a tail with an ``id`` column.

    The threshold is the lowest count that at most ``max_head_size`` words exceed.
    """
    words = vocabulary.withColumn("uses", expr("target + background"))
    # Safe to collect: n tokens produce fewer than sqrt(2n) distinct counts.
    histogram = (
        words.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    tail_frequencies = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_head_size
    ]
    is_frequent = col("uses") > int(tail_frequencies.max(initial=0))
    # Assign ids in frequency order so most bigram keys are close together and compress well.
    head = words.filter(is_frequent).toArrow()
    head = head.sort_by([("uses", "descending"), ("hash", "ascending")])
    n_partitions = get_shuffle_partition_count(vocabulary)
    partition_key = col("hash") % n_partitions
    row_index = (
        row_number().over(
            Window.partitionBy(partition_key).orderBy(desc("uses"), "hash")
        )
        - 1
    )
    ids = (
        row_index.cast("long") * n_partitions
        + partition_key
        + (len(head) + RESERVED_IDS)
    )
    return head, words.filter(~is_frequent).select("hash", ids.alias("id"), *MODELS)


def _plan_numbering_and_buckets(
    blocks: DataFrame,
    head: np.ndarray,
    tail: DataFrame,
    stride: int,
    n_model_bigrams: int = 0,
) -> tuple[VocabularyEncoder, int]:
    """Return the vocabulary encoder and the number of bigram buckets for these blocks."""
    n_words, n_bigrams = _collect_totals(blocks, "sum(n_words)", "sum(n_pairs)")
    min_buckets = get_shuffle_partition_count(blocks)
    head_broadcast = blocks.sparkSession.sparkContext.broadcast(head)
    n_word_buckets = choose_bucket_count(n_words + tail.count(), min_buckets)
    encoder = VocabularyEncoder(
        head_broadcast, stride, n_word_buckets, len(tail.columns) - 1
    )
    return encoder, choose_bucket_count(
        n_bigrams + n_model_bigrams, min_buckets, stride
    )


def _count_pairs(
    blocks: DataFrame, head: np.ndarray, tail: DataFrame, stride: int
) -> DataFrame:
    encoder, n_buckets = _plan_numbering_and_buckets(blocks, head, tail, stride)
    partial_counts = encoder.send_pairs(
        blocks,
        encoder.ask_tail(blocks, tail),
        lambda keys: pack_by_bucket(n_buckets, *np.unique(keys, return_counts=True)),
    )
    by_bucket = partial_counts.groupBy("bucket")
    return by_bucket.applyInArrow(
        lambda packed_counts: _filter_frequent_pairs(n_buckets, packed_counts),
        _PAIR_SCHEMA,
    )


def _filter_frequent_pairs(n_buckets: int, packed_counts: pa.Table) -> pa.Table:
    keys, counts = unpack_rows(n_buckets, packed_counts, 2)
    corpus_ids = np.repeat(
        packed_counts["corpus"].to_numpy(), packed_counts["n_rows"].to_numpy()
    )
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(MODELS) * len(unique_keys), np.int64)
    np.add.at(totals, corpus_ids * len(unique_keys) + inverse, counts)
    totals = np.where(totals >= _MIN_COUNT, totals, 0).reshape(len(MODELS), -1)
    is_frequent = totals.any(axis=0)
    return pa.table(
        [unique_keys[is_frequent], *totals[:, is_frequent]], ["pair", *MODELS]
    )


def _collect_totals(df: DataFrame, *agg_exprs: str) -> list[int]:
    return [value or 0 for value in df.selectExpr(*agg_exprs).head()]
