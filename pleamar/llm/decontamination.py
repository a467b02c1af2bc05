"""Finding benchmark items in a corpus, also when their numbers, names or units have been changed.

Items and documents become templates, whose windows are joined by hash. The windows that match at
one offset between a document and an item form an alignment, which binds each slot of the item to a
value of the document. A re-parameterised question binds them consistently: what is the same in the
item is the same in the document, and different names stay different. Other alignments are dropped,
unless they hold a passage that was copied word for word.

A Bloom filter of bounded size keeps almost all windows that cannot match out of the join. The
corpus is read once, and none of its text is shuffled. Copies of an item are sought once, and a stock
phrase that is too short to be a leak pairs no document with the many items that share it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    flatten,
    get,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pleamar.llm.batches import to_list_array, rebatch_by_text_bytes
from pleamar.llm.frames import (
    schema_with_doc_id,
    broadcast_if_small,
    aggregate_for_skew_join,
    sanitize_text,
)
from pleamar.llm.templates import LITERAL, NAME, TokenizedTexts
from pleamar.scratch import MaterializedBatch, materialize

# At most 16 MB. More windows than that suits only let more of the corpus's through to the join.
_MAX_FILTER_WORDS = 1 << 21
# A key sets four bits of one word: its low bits choose the word, and these six-bit fields the bits.
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)
_WINDOWS_SCHEMA = (
    "place long, n_tokens long, key long, "
    "values array<long>, kinds array<tinyint>, bounds array<long>"
)
_MATCH_COLUMNS = ("position", "n_matched", "coverage", "reparameterised")


@dataclass(frozen=True)
class MatchCriteria:
    """When a document contains an item.

    Windows have ``window`` tokens, and a shorter item is one window. Under ``min_words`` tokens
    cannot be told from chance, so a template needs that many literal words, and a shorter item
    matches nothing. A window with fewer literal words matches if the template around it does, as
    far as it takes to hold that many.

    An alignment counts if at least ``min_consistency`` of its slots are free of conflict. Failing
    that, its copied words count if ``min_tokens`` of them are consecutive. What counts must
    together cover ``min_coverage`` of the item's tokens, or ``min_tokens`` of them.
    """

    window: int = 8
    min_words: int = 4
    min_consistency: float = 0.85
    min_coverage: float = 0.6
    min_tokens: int = 13

    def is_enough(self, n_matched: Column, n_tokens: Column) -> Column:
        """Whether this many of an item's tokens make a leak."""
        return (n_matched / n_tokens >= self.min_coverage) | (
            n_matched >= self.min_tokens
        )


def flag_documents(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Per input row: ``doc_id``, ``contaminated``, ``n_items`` and the best match's columns.

    The best match has the highest ``coverage``, then the smallest ``item_id``. A clean document, as
    every null or empty one is, has coverage 0. Rows that share an id, or have none, share a
    verdict. Long texts are read whole, and other columns are ignored. Without items every document
    is clean, and no documents give no rows.
    """
    first = F.min(struct("item_id"))["item_id"].alias("item_id")
    copies = aggregate_for_skew_join(
        _hash_item_texts(items), "wording", first, count("*").alias("n_copies")
    )
    best = F.min(struct(-col("coverage"), "item_id", "reparameterised"))
    leaks = find_leaks_by_text_hash(docs, items, criteria).join(copies, "wording")
    summary = leaks.groupBy(col("doc_id").alias("leaky_id")).agg(
        F.sum("n_copies").alias("n"),
        F.max("coverage").alias("most"),
        best.alias("best"),
    )
    joined = docs.select("doc_id").join(summary, expr("doc_id <=> leaky_id"), "left")
    return joined.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "ifnull(n, 0) AS n_items",
        "best.item_id",
        "ifnull(most, 0) AS coverage",
        "ifnull(best.reparameterised, false) AS reparameterised",
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """One row per document and distinct item (``item_id``, ``text``) that it contains.

    ``n_matched`` of the item's tokens, a share of ``coverage``, were found, first at the document's
    token ``position``. ``reparameterised`` says that some slot holds another value than the item's.
    Repeated rows on either side count once, null texts match nothing, and other columns are
    ignored.
    """
    leaks = find_leaks_by_text_hash(docs, items, criteria).join(
        _hash_item_texts(items), "wording"
    )
    return leaks.select("doc_id", "item_id", *_MATCH_COLUMNS)


def find_leaks_by_text_hash(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """As ``find_leaks``, with one row for all items of one text, whose hash is ``wording``."""
    sought = items.select(xxhash64("text").alias("doc_id"), "text").distinct()
    widths = range(min(criteria.min_words, criteria.window), criteria.window + 1)
    is_whole = array_max("bounds") - array_min("bounds") == col("n_tokens")
    fits = (size("values") == criteria.window) | is_whole
    renamed = {"doc_id": "wording", "place": "item_place", "values": "expected"}
    sought = (
        _extract_windows(sought, widths, criteria)
        .filter(fits)
        .withColumnsRenamed(renamed)
    )
    sought = materialize(sought, "benchmark-windows").rows
    sought = materialize(_mark_anchors(sought, criteria), "benchmark-anchors")
    widths = [
        row[0] for row in sought.rows.select(size("expected")).distinct().collect()
    ]

    found = _extract_windows(docs, widths, criteria, _build_bloom_filter(sought))
    found = found.selectExpr(
        "doc_id", "key", "place", "bounds[0] AS found_at", "values AS actual"
    )
    hits = _match_windows(materialize(found, "corpus-windows").rows, sought, criteria)
    # Rows that share an id may be very many, so their hits are combined before they meet.
    alignments = _alignments(hits.distinct().repartition("doc_id", "wording"))
    consistent = col("n_conflicts") <= (1 - criteria.min_consistency) * col("n_slots")
    span = criteria.min_tokens - 1
    spans = transform(
        "copied", lambda position, index: get("copied", index + span) - position
    )
    counted = when(consistent, col("positions")).otherwise(col("copied"))
    matches = alignments.filter(consistent | array_contains(spans, span))
    matches = matches.groupBy("doc_id", "wording", "n_tokens").agg(
        size(array_distinct(flatten(collect_set(counted)))).alias("n_matched"),
        F.min("found_at").alias("position"),
        bool_or(consistent & col("changed")).alias("reparameterised"),
    )
    matches = matches.withColumn("coverage", col("n_matched") / col("n_tokens"))
    enough = criteria.is_enough(col("n_matched"), col("n_tokens"))
    return matches.filter(enough).select("doc_id", "wording", *_MATCH_COLUMNS)


def _hash_item_texts(items: DataFrame) -> DataFrame:
    return items.select(xxhash64("text").alias("wording"), "item_id").distinct()


def _mark_anchors(windows: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Add ``is_anchor``, such that every leak of an item holds one of that item's anchors.

    An item's most widely shared windows are no anchors for as long as together they cover too few
    of its tokens to make a leak.
    """
    sharing = aggregate_for_skew_join(
        windows, "key", count_distinct("wording").alias("n_sharing")
    )
    counted = windows.join(sharing, "key")
    token = expr("explode(sequence(array_min(bounds), array_max(bounds) - 1))")
    tokens = counted.filter("n_sharing > 1").withColumn("token", token)
    tokens = tokens.groupBy("wording", "n_tokens", "token").agg(
        F.max("n_sharing").alias("most")
    )
    n_covered = row_number().over(Window.partitionBy("wording").orderBy(desc("most")))
    tokens = tokens.withColumn("enough", criteria.is_enough(n_covered, col("n_tokens")))
    limits = tokens.filter("enough").groupBy("wording").agg(F.max("most").alias("most"))
    is_anchor = expr("n_sharing <= ifnull(most, 1) AS is_anchor")
    return counted.join(limits, "wording", "left").select(*windows.columns, is_anchor)


def _match_windows(
    found: DataFrame, sought: MaterializedBatch, criteria: MatchCriteria
) -> DataFrame:
    """All matching windows of each document and item that have one of its anchors in common."""
    known = broadcast_if_small(sought, row_bytes=160 + 17 * criteria.window)
    stock = known.filter("NOT is_anchor")
    anchored = found.join(known.filter("is_anchor"), "key")
    owner = struct("doc_id").alias("owner")
    wanted = anchored.select(owner, "wording").distinct().join(stock, "wording")
    offered = found.join(stock, "key", "left_semi").distinct().select(owner, "*")
    # Repeated windows compress so well that size estimates would have them broadcast.
    hits = anchored.unionByName(
        wanted.join(offered.hint("merge"), ["owner", "key"]).drop("owner")
    )
    hits = hits.withColumn("offset", col("place") - col("item_place"))
    return hits.drop("key", "place", "item_place", "is_anchor")


def _alignments(hits: DataFrame) -> DataFrame:
    """The matched positions and slot conflicts per offset. An item's length bounds each."""
    tokens = posexplode(arrays_zip("kinds", "expected", "actual")).alias(
        "step", "token"
    )
    keys = ["doc_id", "wording", "n_tokens", "offset"]
    bound = hits.select(
        *keys, "bounds", "found_at", expr("expected = actual AS is_copy"), tokens
    )
    # A copied name stays bound to itself, even if a capitalised neighbour seems to be part of it.
    bound = bound.groupBy(*keys, expr("bounds[step]").alias("position")).agg(
        F.max(struct("is_copy", "token.*")).alias("binding"),
        expr("max(bounds[step + 1]) - 1 AS last"),
        F.min("found_at").alias("found_at"),
    )
    bound = bound.select("*", "binding.*")
    is_slot = col("kinds") != LITERAL
    is_name = col("kinds") == NAME

    def surplus_partners(of: str, among: Column) -> Column:
        pairs = collect_set(when(among, xxhash64("expected", "actual")))
        return size(pairs) - size(collect_set(when(among, col(of))))

    conflicts = surplus_partners("expected", is_slot) + surplus_partners(
        "actual", is_name
    )
    return bound.groupBy(keys).agg(
        flatten(collect_list(sequence("position", "last"))).alias("positions"),
        expr("sort_array(collect_list(IF(is_copy, position, NULL))) AS copied"),
        F.min("found_at").alias("found_at"),
        count_if(is_slot).alias("n_slots"),
        conflicts.alias("n_conflicts"),
        bool_or(col("expected") != col("actual")).alias("changed"),
    )


def _build_bloom_filter(windows: MaterializedBatch) -> np.ndarray:
    n_words = min(1 << windows.n_rows.bit_length(), _MAX_FILTER_WORDS)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {at}) & 63))" for at in _BLOOM_BIT_OFFSETS
    )
    words = windows.rows.groupBy(expr(f"key & {n_words - 1}")).agg(
        expr(f"bit_or({bits})")
    )
    places, values = (column.to_numpy() for column in words.toArrow().columns)
    bloom = np.zeros(n_words, np.int64)
    bloom[places] = values
    return bloom


def _extract_windows(
    docs: DataFrame,
    widths: Sequence[int],
    criteria: MatchCriteria,
    bloom: np.ndarray | None = None,
) -> DataFrame:
    cut = partial(
        _generate_window_batches,
        widths=widths,
        min_words=criteria.min_words,
        bloom=bloom,
    )
    return docs.select("doc_id", sanitize_text()).mapInArrow(
        cut, schema_with_doc_id(docs, _WINDOWS_SCHEMA)
    )


def _generate_window_batches(
    batches: Iterator[pa.RecordBatch],
    widths: Sequence[int],
    min_words: int,
    bloom: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_bytes(batches):
        templates = TokenizedTexts(chunk["text"].to_pylist())
        cuts = (
            (width, *cut)
            for width in widths
            for cut in templates.windows(width, min_words)
        )
        for width, reading, starts, keys in cuts:
            for field in _BLOOM_BIT_OFFSETS if bloom is not None else ():
                is_set = bloom[keys & (len(bloom) - 1)] >> (keys >> field & 63) & 1 == 1
                starts, keys = starts[is_set], keys[is_set]
            bounds = reading.bounds[starts[:, None] + np.arange(width + 1)]
            owners = templates.owners[bounds[:, 0]]
            sizes = np.full(len(starts), width)
            firsts = templates.firsts[owners]
            terms = (starts[:, None] + np.arange(width)).ravel()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(owners),
                    "place": templates.places[bounds[:, 0]] - templates.places[firsts],
                    "n_tokens": np.diff(templates.firsts)[owners],
                    "key": keys,
                    "values": to_list_array(
                        reading.values[terms].view(np.int64), sizes
                    ),
                    "kinds": to_list_array(reading.kinds[terms], sizes),
                    "bounds": to_list_array(
                        (bounds - firsts[:, None]).ravel(), sizes + 1
                    ),
                }
            )
