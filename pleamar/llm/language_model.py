"""Text scoring with a word n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. Weights are bucketed by the length of the longest context seen in training and the
log2 of its count. They are fitted by expectation-maximization on a held-out ("deleted") split of
the training documents, which is excluded from the counts while fitting. Scoring uses all training
counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, log, pmod, when, xxhash64

from pleamar.llm.batches import segment_sums
from pleamar.llm.frames import schema_with_doc_id
from pleamar.llm.ngram_counts import DELETED, KEPT, UNSEEN, Block, TokenBlocks
from pleamar.scratch import materialize

# Buckets per context length: one for each bit of a 64-bit count.
_FREQUENCY_BUCKETS = 64


@dataclass(frozen=True)
class InterpolationModel:
    """Model parameters other than the n-gram counts.

    ``weights`` has a row per bucket and a column per order. Order 0 is the uniform distribution.
    """

    weights: np.ndarray
    n_tokens: int
    n_types: int


def score_documents(
    docs_df: DataFrame,
    is_training: Column,
    order: int = 3,
    delete_one_in: int = 10,
    tolerance: float = 1e-4,
    baseline_pseudocount: float = 0.1,
) -> tuple[DataFrame, InterpolationModel]:
    """Train on the documents matching ``is_training``, then score every document.

    Returns the scores and the fitted model. The scores have one row per input row: ``doc_id``,
    ``held_out`` (``is_training`` is false or null), ``n_tokens``, ``n_known`` (tokens seen in
    training), ``score`` (log10 probability), ``perplexity``, and ``base_score``, the log10
    probability under an additively smoothed unigram model, a baseline for the gain from context.

    A null or empty text consists of just the end token. Duplicate rows are all counted, and copies
    of a text are held out together to prevent leakage. All out-of-vocabulary words share one entry
    in the uniform distribution. Without training documents, every token has probability 1. Fitting
    stops when an iteration gains less than ``tolerance`` nats per held-out token. Long texts are
    not truncated, other columns are ignored, and empty input yields no rows.
    """
    is_deleted = pmod(xxhash64("text"), lit(delete_one_in)) == 0
    split = when(is_training, when(is_deleted, DELETED).otherwise(KEPT)).otherwise(
        UNSEEN
    )
    blocks = TokenBlocks(docs_df, split)
    counts_df = blocks.count_ngrams(order)
    n_types = counts_df.filter("order = 1").agg(F.sum("n_types")).first()[0] or 0

    events_df = materialize(
        _build_held_out_events(blocks, counts_df, order), "held-out-events"
    ).rows
    weights = fit_weights(
        events_df.withColumn("p0", lit(1 / (n_types + 1))), order, tolerance
    )
    model = InterpolationModel(
        weights, blocks.n_tokens[KEPT] + blocks.n_tokens[DELETED], n_types
    )

    def score_group(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(block_row, block_counts, model, baseline_pseudocount)

    columns_ddl = (
        "held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    cogrouped = blocks.rows.groupBy("block").cogroup(
        counts_df.drop("kept_counts").groupBy("block")
    )
    scores_df = cogrouped.applyInArrow(
        score_group, schema_with_doc_id(docs_df, columns_ddl)
    )
    return scores_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)")), model


def fit_weights(events_df: DataFrame, order: int, tolerance: float) -> np.ndarray:
    """Fit mixture weights by expectation-maximization, aggregating the events once per iteration.

    Each event has a ``bucket``, estimates ``p0`` to ``p<order>``, and an occurrence count ``n``.
    A pseudocount of one per usable order keeps those weights positive, and makes them uniform in
    buckets with no events.
    """
    orders = range(order + 1)
    max_orders = np.arange(len(orders) * _FREQUENCY_BUCKETS) // _FREQUENCY_BUCKETS
    pseudocounts = (np.array(orders) <= max_orders[:, None]).astype(np.float64)
    expected_counts = pseudocounts
    best_log_likelihood = -np.inf
    while True:
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        terms = [_lookup_by_bucket(weights[:, k]) * col(f"p{k}") for k in orders]
        mixture_prob, event_count = sum(terms), col("n")
        bucket_stats_df = events_df.groupBy("bucket").agg(
            array(*[F.sum(event_count * term / mixture_prob) for term in terms]).alias(
                "shares"
            ),
            F.sum(event_count * log(mixture_prob)).alias("log_likelihood"),
            F.sum(event_count).alias("n"),
        )
        bucket_stats = bucket_stats_df.collect()
        mean_log_likelihood = sum(row.log_likelihood for row in bucket_stats) / max(
            sum(row.n for row in bucket_stats), 1
        )
        if mean_log_likelihood - best_log_likelihood < tolerance:
            return weights
        expected_counts = pseudocounts.copy()
        best_log_likelihood = mean_log_likelihood
        for row in bucket_stats:
            expected_counts[row.bucket] += row.shares


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return expr(
        f"array({', '.join(f'{value!r}D' for value in values.tolist())})[bucket]"
    )


def _build_held_out_events(
    blocks: TokenBlocks, counts_df: DataFrame, order: int
) -> DataFrame:
    """Count the ``DELETED`` split's token events per block, using estimates from ``KEPT``."""
    estimate_cols = [f"p{k}" for k in range(1, order + 1)]
    n_kept_tokens = blocks.n_tokens[KEPT]

    def count_events(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        _, estimates, buckets = _estimate_ngram_probabilities(
            Block(block_row), block_counts, "kept_counts", order, n_kept_tokens
        )
        columns = [buckets, *(estimate.astype(np.float32) for estimate in estimates)]
        events = pa.table(columns, ["bucket", *estimate_cols])
        grouped = events.group_by(events.column_names, use_threads=False)
        return grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})

    held_out_df = blocks.rows.filter(col("part") == DELETED).drop("doc_ids")
    kept_counts_df = counts_df.filter(col("kept_counts").isNotNull()).drop("counts")
    schema = (
        f"bucket int, {', '.join(f'{name} float' for name in estimate_cols)}, n long"
    )
    cogrouped = held_out_df.groupBy("block").cogroup(kept_counts_df.groupBy("block"))
    return cogrouped.applyInArrow(count_events, schema)


def _estimate_ngram_probabilities(
    block: Block, block_counts: pa.Table, count_col: str, order: int, n_tokens: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return each position's unigram count, estimates for orders 1 and up, and weight bucket."""
    unigram_counts = block.counts(block_counts, 1, count_col)
    # The start-of-document context has the same count as the end token, which ends every block.
    n_documents = unigram_counts[-1]
    context_counts = np.full(len(unigram_counts), float(n_tokens))
    estimates = []
    buckets = np.zeros(len(unigram_counts), np.int32)
    for k in range(1, order + 1):
        ngram_counts = (
            unigram_counts if k == 1 else block.counts(block_counts, k, count_col)
        )
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        np.copyto(
            buckets,
            k * _FREQUENCY_BUCKETS + np.frexp(context_counts)[1] - 1,
            where=context_counts > 0,
        )
        # Every word is followed by a token, so an n-gram's count is also its count as a context.
        context_counts = block.before(ngram_counts, n_documents)
    return unigram_counts, estimates, buckets


def _score_block(
    block_row: pa.Table,
    block_counts: pa.Table,
    model: InterpolationModel,
    pseudocount: float,
) -> pa.Table:
    block = Block(block_row)
    order = model.weights.shape[1] - 1
    unigram_counts, estimates, buckets = _estimate_ngram_probabilities(
        block, block_counts, "counts", order, model.n_tokens
    )
    vocab_size = model.n_types + 1
    components = zip(model.weights.T, [1 / vocab_size, *estimates])
    mixture_probs = sum(weights[buckets] * estimate for weights, estimate in components)
    baseline_probs = (unigram_counts + pseudocount) / (
        model.n_tokens + pseudocount * vocab_size
    )
    return pa.table(
        {
            "doc_id": block_row["doc_ids"][0].values,
            "held_out": np.full(
                len(block.lengths), block_row["part"][0].as_py() == UNSEEN
            ),
            "n_tokens": block.lengths,
            "n_known": segment_sums(unigram_counts > 0, block.lengths),
            "base_score": segment_sums(np.log10(baseline_probs), block.lengths),
            "score": segment_sums(np.log10(mixture_probs), block.lengths),
        }
    )
