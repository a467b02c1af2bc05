"""Language identification with one interpolated Kneser-Ney character model per language.

Text is normalized to lowercase words separated by single spaces. The predicted language is the one
whose model has the lowest cross-entropy, in bits per character. The prediction is rejected if that
is still far above the model's cross-entropy on held-out texts of its own language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from pleamar.llm.batches import (
    lengths_to_offsets,
    segment_sums,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
)
from pleamar.llm.characters import (
    HASH_MULTIPLIER,
    CodePointBuffer,
    fold,
    is_word_character,
    lookup_sorted,
)
from pleamar.llm.frames import (
    broadcast_if_small,
    prefilter_lowest_hashes,
    sanitize_text,
)
from pleamar.scratch import materialize

UNDETERMINED = "und"

_SPACE = ord(" ")
# All models back off to the same uniform distribution, so an unseen script favours none of them.
_ALPHABET_SIZE = 1 << 16
# Text length at which sampling noise adds as much variance to cross-entropy as writing style does.
_NOISY_LENGTH = 200
# Lower bounds that keep a small or very uniform calibration set from rejecting ordinary texts.
_MIN_SPREAD_BITS = 0.1
_MIN_LIMIT = 5.0
_PREDICTION_SCHEMA = "lang string, score double, cross_entropy double, rejected boolean"


@dataclass(frozen=True)
class CharacterModel:
    """One language's n-grams and contexts of all orders, as sorted hashes with parallel values."""

    ngrams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> CharacterModel:
        """Build a model from one language's rows of the ``build_kneser_ney_table`` output."""
        lengths = pc.utf8_length(table["ngram"]).to_numpy()
        code_points = (
            np.array(table["ngram"].to_pylist()).view("<u4").reshape(len(table), -1)
        )
        ngram_hashes, context_hashes = np.empty((2, len(table)), np.uint64)
        for length in np.unique(lengths):
            mask = lengths == length
            ngram_hashes[mask] = _hash_rows(code_points[mask, :length])
            context_hashes[mask] = _hash_rows(code_points[mask, : length - 1])
        sort_indices = np.argsort(ngram_hashes)
        context_hashes, context_indices = np.unique(context_hashes, return_index=True)
        probabilities = table["probability"].to_numpy()
        backoffs = table["backoff"].to_numpy()
        return cls(
            ngram_hashes[sort_indices],
            probabilities[sort_indices],
            context_hashes,
            backoffs[context_indices],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with a calibrated rejection threshold.

    ``usual_bits`` is each model's median cross-entropy on held-out texts of its language. A text is
    rejected if it exceeds that by more than ``limit * spread``; short texts get a wider spread.
    """

    order: int
    models: dict[str, CharacterModel]
    usual_bits: np.ndarray
    spread: float = _MIN_SPREAD_BITS
    limit: float = np.inf

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang``, ``score`` (0 to 1), ``cross_entropy`` (bits), ``rejected``.

        Texts are not truncated. A rejected text still reports its closest language, with a score
        below 0.5. Ties go to the language that sorts first. If the text is null or has no letters,
        or no models were trained, the result is ``und``: rejected, with score 0. No other column is
        read, so duplicate texts get the same prediction.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                self._judge(texts[row_slice].to_pylist())
                for row_slice in slice_by_text_bytes(texts)
            ]
            return pa.concat_arrays(predictions)

        return arrow_udf(predict_batch, _PREDICTION_SCHEMA)(sanitize_text(text))

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and each text's normalized length."""
        ngrams, ngram_indices, lengths = _extract_distinct_ngrams(texts, self.order)
        probabilities = np.full((len(self.models), len(ngrams)), 1 / _ALPHABET_SIZE)
        for k in range(1, self.order + 1):
            suffixes = ngrams[:, -k:]
            suffix_hashes, first_indices, inverse_indices = np.unique(
                _hash_rows(suffixes), return_index=True, return_inverse=True
            )
            context_hashes = _hash_rows(suffixes[first_indices, :-1])
            for model_probs, model in zip(probabilities, self.models.values()):
                model_probs *= lookup_sorted(
                    model.contexts, model.backoffs, context_hashes, 1
                )[inverse_indices]
                model_probs += lookup_sorted(
                    model.ngrams, model.probabilities, suffix_hashes, 0
                )[inverse_indices]
        bits = np.empty((len(texts), len(self.models)))
        for model_index, model_probs in enumerate(probabilities):
            bits[:, model_index] = segment_sums(
                -np.log2(model_probs)[ngram_indices], lengths
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def _judge(self, texts: Sequence[str]) -> pa.Array:
        bits, lengths = self.cross_entropies(texts)
        is_scorable = (lengths > 0) & bool(self.models)
        langs = np.full(len(texts), UNDETERMINED, object)
        scores, min_bits = np.zeros((2, len(texts)))
        is_rejected = ~is_scorable
        if is_scorable.any():
            bits = bits[is_scorable]
            lengths = lengths[is_scorable]
            best_indices, min_bits[is_scorable] = bits.argmin(axis=1), bits.min(axis=1)
            # Adjacent n-grams overlap, so only one in ``order`` counts as independent evidence.
            odds = np.exp2(
                (min_bits[is_scorable, None] - bits) * lengths[:, None] / self.order
            )
            z_scores = (
                (min_bits[is_scorable] - self.usual_bits[best_indices])
                / _length_noise_factor(lengths)
                / self.spread
            )
            inlier_scores = (1 + np.tanh((self.limit - z_scores) / 2)) / 2
            langs[is_scorable] = np.array(list(self.models), object)[best_indices]
            scores[is_scorable], is_rejected[is_scorable] = (
                inlier_scores / odds.sum(axis=1),
                z_scores > self.limit,
            )
        fields = [
            pa.array(langs, pa.string()),
            scores,
            pa.array(min_bits, mask=~is_scorable),
            is_rejected,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang", "score", "cross_entropy", "rejected"]
        )


def fit_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    texts_per_language: int = 4000,
    false_rejection_rate: float = 0.002,
    max_ngrams: int = 8_000_000,
) -> LanguageIdentifier:
    """Fit an identifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Up to ``texts_per_language`` distinct, untruncated texts per language are sampled by hash. Every
    fifth one is held out to calibrate the rejection threshold, so that at most about
    ``false_rejection_rate`` of such texts are rejected. If the holdout set is empty, only texts
    without letters are rejected. Duplicate texts count once, other columns are ignored, and empty
    input yields no models.

    The models are sent to every executor, at about 24 bytes per n-gram. If many languages or large
    scripts push the n-gram count over ``max_ngrams``, the training set is halved until it fits.
    """
    sample_df = _sample_per_language(labelled_df, texts_per_language)
    is_held_out = col("rank") % 5 == 0
    ngram_table = _build_bounded_ngram_table(
        sample_df.filter(~is_held_out), order, max_ngrams
    )
    models = {
        lang: CharacterModel.from_table(ngram_table.filter(pc.field("lang") == lang))
        for lang in sorted(ngram_table["lang"].unique().to_pylist())
    }
    identifier = LanguageIdentifier(order, models, np.zeros(len(models)))
    return _calibrate_rejection(
        identifier, sample_df.filter(is_held_out), false_rejection_rate
    )


def build_kneser_ney_table(
    labelled_df: DataFrame, order: int, discount: float = 0.75
) -> DataFrame:
    """Compute the discounted ``probability`` and context ``backoff`` per ``lang`` and ``ngram``.

    The highest order uses raw counts. Lower orders use continuation counts, that is, the number of
    distinct preceding characters.
    """
    partial_counts_df = labelled_df.select("lang", sanitize_text()).mapInArrow(
        partial(_count_ngrams, order=order), "lang string, ngram string, n long"
    )
    highest_order_df = partial_counts_df.groupBy("lang", "ngram").agg(
        F.sum("n").alias("n")
    )
    suffixes_df = highest_order_df.withColumn(
        "k", explode(sequence(lit(1), lit(order)))
    )
    counts_df = suffixes_df.groupBy(
        "lang", expr("right(ngram, k)").alias("suffix")
    ).agg(
        F.sum("n").alias("occurrences"),
        count_distinct(expr("right(ngram, k + 1)")).alias("continuations"),
    )
    adjusted_count = expr(f"IF(length(suffix) = {order}, occurrences, continuations)")
    context_window = Window.partitionBy(
        "lang", expr("left(suffix, length(suffix) - 1)")
    )
    context_total = F.sum(adjusted_count).over(context_window)
    return counts_df.select(
        "lang",
        col("suffix").alias("ngram"),
        ((adjusted_count - discount) / context_total)
        .cast("float")
        .alias("probability"),
        (discount * count("*").over(context_window) / context_total)
        .cast("float")
        .alias("backoff"),
    )


def _build_bounded_ngram_table(
    sample_df: DataFrame, order: int, max_ngrams: int
) -> pa.Table:
    """Build the n-gram table, halving the per-language sample cap until it fits ``max_ngrams``."""
    while True:
        ngram_batch = materialize(
            build_kneser_ney_table(sample_df, order), "character-models"
        )
        if ngram_batch.n_rows <= max_ngrams:
            return ngram_batch.rows.toArrow()
        max_rank = sample_df.agg(F.max("rank")).first()[0]
        if max_rank == 1:
            raise ValueError(
                f"one text per language has {ngram_batch.n_rows} n-grams: lower the order"
            )
        sample_df = sample_df.filter(col("rank") <= max_rank // 2)


def _calibrate_rejection(
    identifier: LanguageIdentifier, held_out_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            bits, lengths = identifier.cross_entropies(batch["text"].to_pylist())
            label_indices = pc.index_in(
                batch["lang"], pa.array(identifier.models.keys())
            ).to_numpy()
            bits = bits[np.arange(len(label_indices)), label_indices]
            yield pa.record_batch(
                {"model": label_indices, "bits": bits, "length": lengths}
            )

    scores = held_out_df.mapInArrow(
        score_batches, "model int, bits double, length long"
    ).toArrow()
    if not len(scores):
        return identifier
    label_indices, bits, lengths = (column.to_numpy() for column in scores.columns)
    median_bits = np.full(len(identifier.models), bits.max())
    for model_index in np.unique(label_indices):
        median_bits[model_index] = np.median(bits[label_indices == model_index])
    residuals = (bits - median_bits[label_indices]) / _length_noise_factor(lengths)
    spread = max(np.quantile(np.abs(residuals), 0.68), _MIN_SPREAD_BITS)
    threshold = np.quantile(
        residuals / spread, 1 - false_rejection_rate, method="higher"
    )
    return replace(
        identifier,
        usual_bits=median_bits,
        spread=spread,
        limit=max(threshold, _MIN_LIMIT),
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language by hash, with a 1-based ``rank``."""
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.select("lang", sanitize_text(), xxhash64("text").alias("draw"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    hashes_df = materialize(
        valid_df.select("lang", "draw").distinct(), "language-draws"
    ).rows
    ranked_df = prefilter_lowest_hashes(hashes_df, "lang", sample_size).withColumn(
        "rank", rank
    )
    sample_keys = materialize(
        ranked_df.filter(col("rank") <= sample_size), "language-sample-keys"
    )
    sample_df = valid_df.join(
        broadcast_if_small(sample_keys, row_bytes=64), ["lang", "draw"]
    )
    return materialize(
        sample_df.dropDuplicates(["lang", "draw"]), "language-sample"
    ).rows


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            ngrams, ngram_indices, _ = _extract_distinct_ngrams(texts, order)
            ngram_strings = pa.array(ngrams.view(f"<U{order}").ravel(), pa.string())
            columns = [
                pa.repeat(lang, len(ngrams)),
                ngram_strings,
                np.bincount(ngram_indices),
            ]
            yield pa.record_batch(columns, ["lang", "ngram", "n"])


def _extract_distinct_ngrams(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize the texts and dictionary-encode their character n-grams.

    Returns the distinct n-grams as rows of code points, the index of the n-gram ending at each
    character, and the text lengths (0 if a text has no letters). Texts are left-padded with spaces.
    """
    characters = CodePointBuffer(texts)
    raw_lengths = np.diff(characters.starts)
    code_points = characters.mapped(
        lambda c: fold(c) if is_word_character(c) else _SPACE, np.uint32
    )
    has_letter = segment_sums(characters.mapped(str.isalpha, np.bool_), raw_lengths) > 0
    in_word = code_points != _SPACE
    keep_mask = (in_word | np.roll(in_word, 1)) & np.repeat(has_letter, raw_lengths)
    lengths = segment_sums(keep_mask, raw_lengths)
    padded = np.insert(
        code_points[keep_mask],
        np.repeat(lengths_to_offsets(lengths)[:-1], order),
        _SPACE,
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    starts = np.arange(lengths.sum()) + np.repeat(
        np.arange(len(texts)) * order + 1, lengths
    )
    encoded = pa.array(_hash_rows(windows)[starts]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy()
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[ngram_indices] = starts
    return windows[distinct_starts], ngram_indices, lengths


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(code_points), np.uint64)
    for column in code_points.T:
        hashes *= np.uint64(HASH_MULTIPLIER)
        hashes += column
    return hashes


def _length_noise_factor(lengths: np.ndarray) -> np.ndarray:
    """Return the spread of cross-entropy at each text length, relative to that of long texts."""
    return np.sqrt(1 + _NOISY_LENGTH / np.maximum(lengths, 1))
