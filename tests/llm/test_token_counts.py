"""Test token attribution against a character-level reference implementation."""

import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

from pleamar.llm.queries import sentence_token_counts
from pleamar.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    concat_fields,
    split_sentences,
)
from pleamar.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.llm.corpora import make_df, edge_case_rows, generate_text

FOLDER = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
RANKS = "byte_bpe_50k.tiktoken"
SECTIONED = "doc_id long, text string, parts array<struct<name string, length int>>"


def reference_token_count(file, text):
    if file.endswith(".model"):
        return len(
            sentencepiece.SentencePieceProcessor(str(FOLDER / file)).encode(text)
        )
    tokenizer = Tokenizer.from_file(str((FOLDER / file).with_suffix(".json")))
    tokenizer.encode_special_tokens = True
    return len(tokenizer.encode(text, add_special_tokens=False))


def test_tiktoken_spans_match_huggingface_for_same_vocabulary():
    text = f"{generate_text(1, 60, 'cc')}\n\n  𐐀 日本語 <|endoftext|> it's 12345"
    spans = [
        Vocabulary.read(file).span_encoder()(text)
        for file in (RANKS, "byte_bpe_50k.json")
    ]
    assert [offsets.tolist() for offsets in spans[0]] == [
        offsets.tolist() for offsets in spans[1]
    ]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_rule_matches_brute_force(spark, rule):
    texts = {n: "international " + generate_text(n, 30, "cc") for n in range(6)}
    lengths = [0, 1, 2, 2, 0, 3, 7, 4, 1, 1, 5] * 3
    rows = [
        (n, text, [("part", length) for length in lengths]) for n, text in texts.items()
    ]
    docs_df = make_df(spark, rows, SECTIONED)
    vocabulary = Vocabulary.read(RANKS)
    section_counts = count_tokens(docs_df, vocabulary, col("parts"), rule).collect()

    expected_tokens = Counter()
    expected_crossing = Counter()
    encode = vocabulary.span_encoder()
    for n, text in texts.items():
        section_by_char = [
            s for s, length in enumerate([*lengths, len(text)]) for _ in range(length)
        ]
        for start, end in zip(*encode(text)):
            token_sections = section_by_char[start:end]
            max_overlap_section = max(
                token_sections,
                key=lambda section: (token_sections.count(section), section),
            )
            assigned_section = {
                "first": token_sections[0],
                "last": token_sections[-1],
                "overlap": max_overlap_section,
            }[rule]
            expected_tokens[n, assigned_section] += 1
            expected_crossing[n, assigned_section] += len(set(token_sections)) > 1
    assert (
        Counter({(r.doc_id, r.section): r.n_tokens for r in section_counts})
        == expected_tokens
    )
    assert (
        Counter({(r.doc_id, r.section): r.n_crossing for r in section_counts})
        == expected_crossing
    )
    assert expected_crossing.total() > 20


@pytest.mark.parametrize("file", [RANKS, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_section_counts_sum_to_document_total_for_edge_cases(spark, file):
    counts_df = count_tokens(
        make_df(spark, edge_case_rows()), Vocabulary.read(file), split_sentences("text")
    )
    totals = (
        counts_df.groupBy("doc_id")
        .agg(F.sum("n_tokens"), expr("sum(end - start)"))
        .collect()
    )
    row_counts = Counter(edge_case_rows())
    assert {doc_id: tuple(sums) for doc_id, *sums in totals} == {
        doc_id: (n * reference_token_count(file, text or ""), n * len(text or ""))
        for (doc_id, text), n in row_counts.items()
    }


def test_clamps_invalid_sections_and_keeps_trailing_text(spark):
    rows = [
        (1, "one two", None),
        (2, "one two", [("a", None), None, ("b", -4), ("c", 3)]),
        (3, "one", [("a", 99), ("b", 5)]),
    ]
    counts_df = count_tokens(
        make_df(spark, rows, SECTIONED), Vocabulary.read(RANKS), col("parts")
    )
    assert [
        (r.doc_id, r.name, r.start, r.end, r.n_tokens)
        for r in sorted(counts_df.collect())
    ] == [
        (1, None, 0, 7, 2),
        *[(2, name, 0, 0, 0) for name in ("a", None, "b")],
        (2, "c", 0, 3, 1),
        (2, None, 3, 7, 1),
        (3, "a", 0, 3, 1),
        (3, "b", 3, 3, 0),
    ]


def test_counts_field_tokens_within_concatenated_record(spark):
    text, sections = concat_fields(
        {"title": lit("Hello"), "body": lit("big world")}, " "
    )
    docs_df = spark.range(1).select(col("id").alias("doc_id"), text.alias("text"))
    counts_df = count_tokens(docs_df, Vocabulary.read(RANKS), sections)
    assert counts_df.select("name", "n_tokens", "n_crossing").collect() == [
        ("title", 1, 0),
        ("body", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        make_df(spark, []), Vocabulary.read(RANKS), split_sentences("text")
    ).isEmpty()


def test_job_covers_all_documents_without_shuffle(spark, sample_dir, capsys):
    counts_df = sentence_token_counts(spark, sample_dir)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert counts_df.select("doc_id").distinct().count() == docs_df.count()


def test_whitespace_run_tokenization_matches_huggingface():
    lengths = [1, 2, 3, 4095, 4096, 4097, 4098, 8193, 1_000_100]
    text = "".join("\n" * length + "word" for length in lengths) + " \n" * 4096
    tiktoken_encode, hf_encode = (
        Vocabulary.read(file).span_encoder() for file in (RANKS, "byte_bpe_50k.json")
    )
    assert tiktoken_encode(text)[1].tolist() == hf_encode(text)[1].tolist()
