"""Small synthetic corpora for tests."""

import random
import zlib

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so".split(),
    "bb": "sch ber ung ä ich ten pf".split(),
    "cc": "eau qué oi lle è ment çu".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size score count key position part draw rank fingerprint blob row findings".split()
)


def generate_text(seed, n_words, lang="aa"):
    """Generate deterministic synthetic text in ten-word sentences."""
    rng = random.Random(f"{seed}{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 10 == 9) for index, word in enumerate(words))


def edge_case_rows():
    """Return (ID, text) rows covering null, empty, blank, very long, non-BMP and duplicate data."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "One"),
        (905, "ÉA 𐐀\u00a0b\x1cc \x00 İ <|endoftext|> 日本語"),
        (906, generate_text("long", 150_000)),
        (907, generate_text("twin", 40)),
        (907, generate_text("twin", 40)),
        (908, generate_text("twin", 40)),
        (None, generate_text("anonymous", 30)),
    ]


def make_df(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def holdout_fold(doc_id, n_folds):
    """Return the fold that the jobs assign a document to for the holdout split."""
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sorted_tuples(rows):
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
