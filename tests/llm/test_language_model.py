"""Test deleted interpolation against a dictionary-based reference implementation."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pleamar.llm.language_model import fit_weights, score_documents
from pleamar.llm.queries import language_model_scores
from tests.llm.corpora import holdout_fold, make_df, edge_case_rows, generate_text

END, START = None, 0


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def extract_trigrams(text):
    padded = [START, START, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceModel:
    def __init__(self, texts, weights):
        self.weights = weights
        trigrams = [trigram for text in texts for trigram in extract_trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.types = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def probability(self, trigram):
        ngrams = [
            trigram[start:] for start in (2, 1, 0) if self.contexts[trigram[start:-1]]
        ]
        bucket = 64 * len(ngrams) + self.contexts[ngrams[-1][:-1]].bit_length() - 1
        estimates = [self.counts[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams]
        uniform = 1 / (len(self.types) + 1)
        return sum(w * p for w, p in zip(self.weights[bucket], [uniform, *estimates]))


def test_scores_match_brute_force_across_blocks_relays_and_shards(spark, monkeypatch):
    monkeypatch.setattr("pleamar.llm.ngram_counts.BLOCK_BYTES", 1)
    monkeypatch.setattr("pleamar.llm.ngram_counts.SHARD_TOKENS", 20_000)
    monkeypatch.setattr("pleamar.llm.ngram_counts.FAN_OUT_BITS", 1)
    rows = [(n, generate_text(n % 90, n % 40)) for n in range(120)] + edge_case_rows()
    scores_df, mixture = score_documents(
        make_df(spark, rows), col("doc_id") % 6 != 0, delete_one_in=3
    )
    model = ReferenceModel([text for n, text in rows if n and n % 6], mixture.weights)
    scored_rows = scores_df.collect()
    assert len(scored_rows) == len(rows)
    assert {row.doc_id: row.score for row in scored_rows} == pytest.approx(
        {
            n: sum(math.log10(model.probability(t)) for t in extract_trigrams(text))
            for n, text in rows
        }
    )
    for context in [
        (START, START),
        (START, "ka"),
        ("ka", "lo"),
        ("new", "ka"),
        ("ka", "new"),
    ]:
        outcomes = [*model.types, "new"]
        assert sum(
            model.probability((*context, token)) for token in outcomes
        ) == pytest.approx(1)


def test_job_counts_all_training_tokens(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    counts = Counter(
        token for n in texts if holdout_fold(n, 10) for token in tokenize(texts[n])
    )
    total = counts.total()
    scored_rows = language_model_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        token_counts = [counts[token] for token in tokenize(texts[row.doc_id])]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        n_in_vocab = sum(c > 0 for c in token_counts)
        assert row[1:6] == (
            holdout_fold(row.doc_id, 10) == 0,
            len(token_counts),
            n_in_vocab,
            total,
            pytest.approx(base_score),
        )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_expectation_maximisation_recovers_weights_per_bucket(spark):
    # The estimates are (0.5, 0.5) and (1, 0), so a first-outcome rate of 90% gives weights (0.2, 0.8).
    events = [(64, 0.5, 1.0, 9000), (64, 0.5, 0.0, 1000)]
    events += [(65, 0.5, 1.0, 6500), (65, 0.5, 0.0, 3500)]
    events_df = spark.sql(f"VALUES {str(events)[1:-1]} AS events (bucket, p0, p1, n)")
    weights = fit_weights(events_df, order=1, tolerance=1e-6)
    np.testing.assert_allclose(
        weights[64:67], [[0.2, 0.8], [0.7, 0.3], [0.5, 0.5]], atol=0.02
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df, _ = score_documents(make_df(spark, [(1, "a b")]), lit(False))
    assert scores_df.collect() == [(1, True, 3, 0, 0.0, 0.0, 1.0)]
    assert score_documents(make_df(spark, []), lit(True))[0].isEmpty()
