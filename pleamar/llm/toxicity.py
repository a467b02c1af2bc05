"""Score toxicity from the clauses matched by a weighted finite-state grammar.

Labels are used to extend the insult lexicon and to calibrate clause weights into a probability.
Scoring depends only on the text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from pleamar.llm.batches import slice_by_text_bytes
from pleamar.llm.characters import (
    CodePointBuffer,
    is_word_character,
    lookup_sorted,
    find_token_spans,
)
from pleamar.llm.clause_grammar import (
    ABUSE_SYMBOLS,
    PUNCTUATION,
    SEED_WORDS,
    SYMBOLS,
    build_grammar,
)
from pleamar.llm.frames import hash_sample, broadcast_if_small, sanitize_text
from pleamar.llm.simhash import fingerprint
from pleamar.scratch import materialize

# Coefficients for the intercept, total abuse weight and abuse density. With these defaults, one
# plain insult makes a short sentence toxic, but not a long page. Fitting uses them as the mean of a
# Gaussian prior with the standard deviations below.
DEFAULT_COEFFICIENTS = (-4.0, 3.0, 8.0)
_PRIOR_STDDEV = (2.0, 2.0, 20.0)

_CLAUSE_TYPE = "struct<start int, end int, kind string, weight double>"
_CLAUSE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned additions to the seed lexicon (word to symbol) and logistic model coefficients."""

    learned_words: Mapping[str, str] = field(default_factory=dict)
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labels: int = 100_000
    ) -> ToxicityModel:
        """Fit on a sample of at most ``max_labels`` labels (``doc_id``, ``toxic`` 0 or 1).

        The sample is split 75/25 between learning the lexicon and fitting the coefficients. Null
        labels and IDs are ignored, and conflicting labels for a document resolve to 1. Without
        labels, the seed model is returned.
        """
        examples = _sample_training_examples(docs, labels, max_labels)
        is_calibration = pmod(xxhash64("text"), lit(4)) == 0
        model = cls(dict(learn_insults(examples.filter(~is_calibration)).collect()))
        matched = examples.filter(is_calibration).withColumn(
            "found", model.match(col("text"))
        )
        calibration_data = np.array(
            matched.select(*_build_features(col("found")), "toxic").collect()
        )
        *features, toxic = calibration_data.reshape(-1, len(DEFAULT_COEFFICIENTS) + 1).T
        return replace(
            model, coefficients=tuple(_fit_logistic(np.transpose(features), toxic))
        )

    def match(self, text: Column) -> Column:
        """Return a struct of ``n_words`` and all ``clauses`` in the text with a positive weight.

        Each clause has ``start`` and ``end`` (code points, end exclusive), ``weight``, and the
        ``kind`` of its most severe abuse: ``threat``, ``insult`` or ``cited``.
        """
        matcher = _ClauseMatcher(self.learned_words)

        def match_batch(texts: pa.Array) -> pa.Array:
            chunks = [
                matcher.match(texts[row_slice].to_pylist())
                for row_slice in slice_by_text_bytes(texts)
            ]
            return pa.concat_arrays(chunks)

        return arrow_udf(match_batch, f"n_words long, clauses array<{_CLAUSE_TYPE}>")(
            sanitize_text(text)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``n_words`` and ``clauses`` for each input row.

        All texts without a matched clause, including null and empty ones, get the same score. Long
        texts are not truncated, null IDs and duplicate rows are scored normally, extra columns are
        ignored, and empty input returns an empty DataFrame.
        """
        matched = docs.select("doc_id", self.match(col("text")).alias("found"))
        terms = zip(self.coefficients, _build_features(col("found")))
        log_odds = sum(float(coefficient) * feature for coefficient, feature in terms)
        return matched.select(
            "doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "found.*"
        )


def learn_insults(
    examples: DataFrame, min_llr: float = 6.5, top_k: int = 4
) -> DataFrame:
    """Learn an insult lexicon (``word``, ``symbol``) from texts with ``toxic`` labels.

    A candidate word must occur mostly in toxic texts, with a log-likelihood ratio of at least
    ``min_llr`` against the base rate. A passage shared by toxic texts makes all of its rare words
    candidates, so a word must also rank among the ``top_k`` candidates of at least one toxic text.
    This limits the result to ``top_k`` words per example.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]+"), 0)
    occurrences = examples.select(
        xxhash64("text").alias("example"),
        "toxic",
        explode(array_distinct(words)).alias("word"),
    )
    counts = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("n_toxic"), count("*").alias("n")
    )
    counts = materialize(counts, "word-counts").rows
    base_rate = counts.selectExpr(
        "ifnull((sum(n_toxic) + 1) / (sum(n) + 2), 0.5D)"
    ).first()[0]

    toxic_rate = col("n_toxic") / col("n")
    llr = col("n") * (
        _kl_divergence_term(toxic_rate, base_rate)
        + _kl_divergence_term(1 - toxic_rate, 1 - base_rate)
    )
    candidates = counts.filter(
        (toxic_rate > (1 + base_rate) / 2) & (llr >= min_llr)
    ).select(
        "word",
        llr.alias("evidence"),
        when(toxic_rate >= 0.8, "insult").otherwise("mild").alias("symbol"),
    )
    candidates = broadcast_if_small(
        materialize(candidates, "candidate-words"), row_bytes=96
    )
    rank = row_number().over(
        Window.partitionBy("example").orderBy(desc("evidence"), "word")
    )
    ranked = (
        occurrences.filter("toxic = 1")
        .join(candidates, "word")
        .distinct()
        .withColumn("rank", rank)
    )
    return ranked.filter(col("rank") <= top_k).select("word", "symbol").distinct()


class _ClauseMatcher:
    """Clause matcher holding the lexicon and composed grammar, serialized to executors."""

    def __init__(self, learned_words: Mapping[str, str]):
        seeds = {
            word: symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        # Learned symbols can override "mild" seed words, but no other seed class.
        lexicon = seeds | {
            w: s for w, s in learned_words.items() if seeds.get(w, "mild") == "mild"
        }
        word_buffer = CodePointBuffer(list(lexicon))
        hashes = word_buffer.folded_hashes(
            word_buffer.starts[:-1], word_buffer.starts[1:] - 1
        )
        self._hashes, unique_idx = np.unique(hashes, return_index=True)
        self._codes = np.array(list(map(SYMBOLS.index, lexicon.values())))[unique_idx]
        self._marks = {
            c: -SYMBOLS.index(s) for s, marks in PUNCTUATION.items() for c in marks
        }
        self._grammar = build_grammar()

    def match(self, texts: Sequence[str]) -> pa.Array:
        characters = CodePointBuffer(texts)
        char_classes = characters.mapped(
            lambda c: self._marks.get(c, is_word_character(c)), np.int8
        )
        starts, ends = find_token_spans(char_classes)
        is_word = char_classes[starts] > 0
        text_idx = characters.text_at(starts)
        codes = lookup_sorted(
            self._hashes, self._codes, characters.folded_hashes(starts, ends), 0
        )
        codes = np.where(is_word, codes, -char_classes[starts])

        clause_bounds = np.concatenate(
            [[-1], np.flatnonzero(codes == SYMBOLS.index("end"))]
        )
        abuse_idx = np.flatnonzero(
            np.isin(codes, list(map(SYMBOLS.index, ABUSE_SYMBOLS)))
        )
        clauses = [[] for _ in texts]
        for clause_idx in np.unique(np.searchsorted(clause_bounds, abuse_idx)):
            first, stop = clause_bounds[clause_idx - 1] + 1, clause_bounds[clause_idx]
            symbols = [SYMBOLS[code] for code in codes[first:stop].tolist()]
            output_symbols, weight = self._grammar.run(symbols)
            if weight > 0:
                text_offset = characters.starts[text_idx[first]]
                kind = next(
                    kind
                    for kind in ("threat", "insult", "cited")
                    if kind in output_symbols
                )
                span = starts[first] - text_offset, ends[stop - 1] - text_offset
                clauses[text_idx[first]].append((*span, kind, weight))
        n_words = np.bincount(text_idx[is_word], minlength=len(texts))
        fields = [pa.array(n_words), pa.array(clauses, pa.list_(_CLAUSE_ARROW_TYPE))]
        return pa.StructArray.from_arrays(fields, ["n_words", "clauses"])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample labeled texts, keeping roughly one per near-duplicate cluster.

    A large cluster would make every word of one toxic text look like an insult, so a text is kept
    only if no earlier text with the same label shares any of its three SimHash bands.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialize(
        hash_sample(valid_labels, "doc_id", max_labels, valid_labels.count()),
        "label-sample",
    )
    texts = docs.select("doc_id", sanitize_text()).join(
        broadcast_if_small(sample, row_bytes=32), "doc_id"
    )
    dedup_columns = {
        "example": monotonically_increasing_id(),
        "bits": fingerprint(col("text")),
    }
    examples = materialize(texts.withColumns(dedup_columns), "labelled-texts").rows
    representatives = examples.groupBy("toxic", "bits").agg(
        min_by("example", "doc_id").alias("example")
    )
    bands = [
        shiftright("bits", 21 * band_idx).bitwiseAND(2**21 - 1) for band_idx in range(3)
    ]
    band_windows = [
        Window.partitionBy("toxic", band).orderBy(xxhash64("bits")) for band in bands
    ]
    ranked = representatives.withColumn(
        "rank", greatest(*map(row_number().over, band_windows))
    )
    selected_ids = materialize(ranked.filter("rank = 1").select("example"), "examples")
    return examples.join(
        broadcast_if_small(selected_ids, row_bytes=32), "example"
    ).select("text", "toxic")


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0)


def _build_features(matches: Column) -> list[Column]:
    weight = aggregate(matches["clauses"]["weight"], lit(0.0), lambda acc, x: acc + x)
    return [lit(1.0), log1p(weight), sqrt(weight / (matches["n_words"] + 10))]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit MAP logistic regression coefficients using Newton's method with step halving."""
    prior = np.array(DEFAULT_COEFFICIENTS)
    precision = np.array(_PRIOR_STDDEV) ** -2

    def loss(params: np.ndarray) -> float:
        log_odds = features @ params
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + precision @ (params - prior) ** 2 / 2

    coefficients = prior
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probs - labels) + precision * (coefficients - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(precision)
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-8:
            return coefficients
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
