"""Tests for template-based decontamination. The benchmark questions here are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pleamar.llm.decontamination import _alignments, find_leaks, flag_documents
from pleamar.llm.queries import benchmark_leaks
from tests.llm.corpora import make_df, edge_case_rows, generate_text

ITEMS = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} buys {} of apples at the market and then gives {} of them to {}. Later that day {} returns "
    "half of those apples to {} as a gift. How many apples does {} have at the end?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "12 kg", "4 kg", "Ann", "Ann", "Tom", "Tom"
)


@pytest.mark.parametrize("filter_words", [1 << 21, 1])
def test_detects_copies_and_consistent_substitutions(spark, monkeypatch, filter_words):
    monkeypatch.setattr("pleamar.llm.decontamination._MAX_FILTER_WORDS", filter_words)
    variant = QUESTION_TEMPLATE.format(
        "Zoë", "1,200.5 pounds", "nine pounds", "Li", "Li", "Zoë", "Zoë"
    )
    numbers = " ".join(map(str, range(20)))
    expected = {
        f"{generate_text(1, 25)} {ORIGINAL_QUESTION} {generate_text(2, 25)}": (
            1,
            False,
        ),
        ORIGINAL_QUESTION.upper().replace(" ", "\n"): (1, False),
        ORIGINAL_QUESTION.lower().replace(".", ""): (1, False),
        ORIGINAL_QUESTION[:90]: (1, False),
        f"{generate_text(3, 150_000)} {variant}": (1, True),
        f"{variant} {variant.replace('Li', 'Omar')}": (1, True),
        QUESTION_TEMPLATE.format("Al", "3 kg", "2 miles", "Bo", "Cy", "Di", "Ed"): (
            None,
            False,
        ),
        "Tom buys 12 kg of pears and Ann buys 4 kg of apples.": (None, False),
        "so, what is the capital of Peru": (2, False),
        "what is the meaning of life": (None, False),
        f"rows {numbers}": (3, False),
        " ".join(map(str, range(100, 130))): (None, False),
        "yes": (None, False),
        "we add 7 to 9": (None, False),
    }
    items = [(1, ORIGINAL_QUESTION), (2, "What is the capital of Peru?"), (3, numbers)]
    items += [(4, "yes"), (5, "add 2 to 3")]
    texts = list(expected)
    flagged = flag_documents(
        make_df(spark, list(enumerate(texts))), make_df(spark, items, ITEMS)
    )
    actual = {
        row.doc_id: (row.item_id, row.reparameterised) for row in flagged.collect()
    }
    assert actual == dict(enumerate(expected.values()))


def test_template_slots_match_variable_length_values(spark):
    giver, taker = "Mary Ann Lee", "Jean-Luc"
    variant = QUESTION_TEMPLATE.format(
        giver, "two hundred kg", "twenty-five kg", taker, taker, giver, giver
    )
    texts = [(1, ORIGINAL_QUESTION), (2, variant)]
    docs = make_df(spark, [*texts, (3, variant.lower()), (4, variant.title())])
    leaks = (
        find_leaks(docs, make_df(spark, texts, ITEMS)).filter("coverage = 1").collect()
    )
    assert {(row.doc_id, row.item_id): row.reparameterised for row in leaks} == {
        **dict.fromkeys([(1, 1), (2, 2), (3, 2), (4, 2)], False),
        **dict.fromkeys([(1, 2), (2, 1)], True),
    }


def test_questions_with_many_names_numbers_and_units_match_in_full(spark):
    def format_numbers(start, count=30):
        return ", ".join(map(str, range(start, start + count)))

    sum_template = "{} has {}, {} has {} and {} has {}. How much in total?"
    list_templates = [
        "What is the median of {}?",
        "add up {} and halve",
        "{} are to be sorted",
    ]
    items = [sum_template.format("Tom", "12 kg", "Ann", "4 kg", "Bob", "7 kg")]
    items += [template.format(format_numbers(1)) for template in list_templates]
    variants = [
        sum_template.format("Mary Lee", "30 lb", "Li", "nine lb", "Omar", "2 lb")
    ]
    variants += [template.format(format_numbers(100)) for template in list_templates]
    variants += [
        f"{generate_text(1, 20)} 77, {variant} 78 {generate_text(2, 20)}"
        for variant in variants
    ]
    clean = [sum_template.format("Al", "3 lb", "Al", "5 miles", "Al", "8 days")]
    clean += [
        format_numbers(100),
        f"add up {format_numbers(100)} and double",
        f"rows {format_numbers(99, 50_000)} end",
    ]
    clean += [
        "add up",
        f"{format_numbers(100)} and halve",
        f"add up {format_numbers(100)}",
        "and halve",
    ]
    docs = spark.createDataFrame(
        enumerate(variants + clean), "doc_id long, text string"
    ).coalesce(1)
    leaks = find_leaks(docs, make_df(spark, list(enumerate(items)), ITEMS))
    actual = leaks.select("doc_id", "item_id", "coverage", "reparameterised").collect()
    assert sorted(actual) == [
        (n, n % len(items), 1.0, True) for n in range(len(variants))
    ]


def test_detects_copied_passage_adjacent_to_names(spark):
    passage = "Later that day Ann returns half of those apples to Tom as a gift."
    docs = make_df(
        spark, [(1, f"Greetings from Bob. {passage}"), (2, f"Dear {ORIGINAL_QUESTION}")]
    )
    leaks = find_leaks(docs, make_df(spark, [(1, ORIGINAL_QUESTION)], ITEMS))
    assert sorted(leaks.select("doc_id", "n_matched", "reparameterised").collect()) == [
        (1, len(passage.split()), False),
        (2, len(ORIGINAL_QUESTION.split()), False),
    ]


def test_boilerplate_and_duplicate_items_do_not_inflate_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []

    def alignments_spy(hits):
        pair_counts.append(hits.select("doc_id", "wording").distinct().count())
        return _alignments(hits)

    monkeypatch.setattr("pleamar.llm.decontamination._alignments", alignments_spy)
    phrase = "which of the following statements is most likely to be true"
    items = [
        (n, f"{phrase} {'q' * n} {generate_text(n, 12, 'bb')}") for n in range(1, 101)
    ]
    docs = [(n, f"{phrase} {generate_text(n, 20)}") for n in range(100)] + [
        (None, items[6][1])
    ]
    items += [(n, items[6][1]) for n in range(1000, 1050)]
    flagged = flag_documents(make_df(spark, docs), make_df(spark, items, ITEMS))
    assert flagged.filter("contaminated").collect() == [(None, True, 51, 7, 1.0, False)]
    assert pair_counts == [1]


def test_anchor_join_matches_join_on_all_windows(spark, monkeypatch):
    rng = random.Random(0)
    phrases = [
        generate_text(n, n_words)
        for n, n_words in enumerate([3, 5, 8, 8, 9, 11, 12, 13, 16])
    ]
    phrases += [
        f"{name} has 3 kg of rice in the shop" for name in ("Al", "Bo", "Mary Ann")
    ]
    texts = [
        (n, " ".join(rng.choices(phrases, k=rng.randint(1, 4)))) for n in range(90)
    ]
    docs = make_df(spark, texts[:50])
    items = make_df(spark, texts[50:], ITEMS)
    anchored_leaks = sorted(find_leaks(docs, items).collect())
    monkeypatch.setattr(
        "pleamar.llm.decontamination._mark_anchors",
        lambda windows, _: windows.withColumn("is_anchor", lit(True)),
    )
    assert len(anchored_leaks) > 100 and anchored_leaks == sorted(
        find_leaks(docs, items).collect()
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    edge_case_items = [
        (7, ORIGINAL_QUESTION),
        (7, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (5, None),
        (None, ""),
    ]
    items = make_df(spark, edge_case_items, ITEMS)
    docs = make_df(
        spark,
        [
            *edge_case_rows(),
            (1, f"two words {ORIGINAL_QUESTION}"),
            (1, f"two words {ORIGINAL_QUESTION}"),
        ],
    )
    assert sorted(
        find_leaks(docs, items).select("doc_id", "item_id", "position").collect()
    ) == [
        (1, 7, 2),
        (1, 8, 2),
    ]
    flagged = flag_documents(docs, items).collect()
    assert len(flagged) == len(edge_case_rows()) + 2
    assert [row for row in flagged if row.contaminated] == [
        (1, True, 2, 7, 1.0, False)
    ] * 2


def test_empty_tables(spark):
    assert flag_documents(
        make_df(spark, []), make_df(spark, [(1, ORIGINAL_QUESTION)], ITEMS)
    ).isEmpty()
    (row,) = flag_documents(
        make_df(spark, [(1, ORIGINAL_QUESTION)]), make_df(spark, [], ITEMS)
    ).collect()
    assert not row.contaminated


def test_job_flags_documents_with_13_gram_overlap(spark, larger_sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    docs, items = (
        pq.read_table(f"{larger_sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item["text"]) for item in items))
    expected = {
        doc["doc_id"] for doc in docs if extract_ngrams(doc["text"]) & benchmark_ngrams
    }
    actual = benchmark_leaks(spark, larger_sample_dir).filter("contaminated").collect()
    assert expected and {row.doc_id for row in actual} == expected
