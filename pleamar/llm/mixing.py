"""Mixing sources to target weights, in blocks of tokens that fill numbered shards.

A source's documents are laid end to end in a seeded order, once per epoch, and that line is cut
into blocks. The mix's slots go to the sources one after another by the Sainte-Laguë rule. A shard
is a run of slots, so it has a whole quota of blocks per source, and every prefix of the shards is
itself in proportion. A source fills its slots with whole epochs first, and then with a seeded
choice of the next epoch's blocks. All blocks are equally long but a source's last, which is cut at
its target, so even a source far smaller than a block gets its share. Only sizes are shuffled to
plan a mix; one row per source is collected.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    inline,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from pleamar.functions.arrays import let
from pleamar.llm.apportionment import allocate_capped_shares, sainte_lague
from pleamar.llm.frames import (
    join_deduplicated,
    broadcast_if_small,
    sanitize_text,
    with_running_total,
)
from pleamar.operators.skew import COPIES_PER_CHUNK, number_copies
from pleamar.scratch import MaterializedBatch, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PADDED_WORD_PATTERN = rf"[\x20\x09-\x0D]*+{_WORD_PATTERN}[\x20\x09-\x0D]*"

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixSettings:
    """The mix holds ``budget`` times the corpus's tokens, none over ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: int = 3
    max_block_tokens: int = 2048
    shard_blocks: int = 4096
    seed: int = 0

    def block_tokens(self, targets: np.ndarray) -> int:
        """Shards are in proportion to within about a block, so blocks shrink for small targets.

        They do so until the smallest target takes 200 of them, or the whole mix a million.
        """
        smallest = targets[targets > 0].min(initial=targets.sum())
        return int(
            min(self.max_block_tokens, max(smallest // 200, targets.sum() // 1e6, 1))
        )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    - ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``,
      ``target`` and ``taken``.
    - ``quotas`` has the number of blocks, ``quota``, for each ``shard`` and ``source``. A source's
      last block counts as one, however short.
    - ``pieces`` has the tokens ``start`` to ``end`` (exclusive) that the document at an ``offset``
      of its source's line gives in an ``epoch`` to a ``slot`` of a ``shard``, at ``position`` in
      that slot's block.
    """

    block_tokens: int
    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    size: Column,
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``source``), each of ``size`` tokens, null being 0.

    ``weights`` may be a function of the sources, which it gets by code point with null last. Null
    is a source like any other, and one without a weight is not taken. A target stops at
    ``max_epochs`` times its source, and the excess is reshared by weight. Each source gives its
    target to the nearest token. Tied quotients go to the earlier source. Repeated rows are separate
    documents. The same rows and seed give the same mix, however they are partitioned; no rows give
    an empty one. A long document spans many blocks, ids may be null, and other columns are ignored.
    """
    sized = docs.select(
        "doc_id", "source", coalesce(size, lit(0)).cast("long").alias("size")
    )
    sized = materialize(sized, "document-sizes")
    totals = sized.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.toArrow().sort_by("source")
    names = totals["source"].to_pylist()
    sizes = totals["source_size"].to_numpy()
    by_name = weights(names) if callable(weights) else weights
    shares = np.array([by_name.get(name, 0) for name in names], np.float64)
    if not (np.isfinite(shares) & (shares >= 0)).all():
        raise ValueError("weights must be finite and not negative")

    targets = allocate_capped_shares(
        shares, settings.max_epochs * sizes, settings.budget * sizes.sum()
    )
    block = settings.block_tokens(targets)
    n_tokens = np.rint(targets).astype(np.int64)
    n_blocks = -(-n_tokens // block)
    apportion = partial(sainte_lague, targets, n_blocks)
    table = _build_source_metadata(totals, targets, n_tokens, block, settings.seed)
    sources = MaterializedBatch(docs.sparkSession.createDataFrame(table), len(table))
    sources = broadcast_if_small(
        sources, row_bytes=64 + table.nbytes // max(len(table), 1)
    )

    quotas = _compute_shard_quotas(
        sources, apportion, int(n_blocks.sum()), settings.shard_blocks
    )
    lined = _assign_source_offsets(sized, settings.seed).join(
        sources, expr("own_source <=> source")
    )
    # Size estimates miss that a quota becomes thousands of slots, and would have them broadcast.
    slots = _select_blocks(quotas, block).hint("merge")
    pieces = (
        _split_into_blocks(lined, block)
        .join(slots, ["party", "block"])
        .filter("position < room")
    )
    pieces = pieces.withColumn("end", expr("least(end, start + room - position)"))
    places = ["shard", "slot", "position", "epoch", "start", "end"]
    pieces = pieces.select("doc_id", "source", "party", "offset", "size", *places)
    pieces = materialize(pieces, "mix-pieces").rows
    taken = pieces.groupBy("party", "offset").agg(expr("sum(end - start) AS taken"))
    # Any number of empty documents may share an offset, so they stay out of the join.
    filled = lined.filter("size > 0").join(taken, ["party", "offset"], "left")
    documents = filled.unionByName(
        lined.filter("size <= 0"), allowMissingColumns=True
    ).selectExpr(
        "doc_id", "source", "size", "source_size", "target", "ifnull(taken, 0) AS taken"
    )
    return MixPlan(
        block,
        documents,
        quotas.select("shard", "source", "quota"),
        pieces.drop("party"),
    )


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space."""
    return regexp_count(sanitize_text(text), lit(_WORD_PATTERN))


def with_texts(mix: MixPlan, docs: DataFrame) -> DataFrame:
    """The pieces of a mix that was sized by ``word_count``, each with its words as ``text``.

    Rows of ``docs`` that share an id must share their text. Words keep the white space around them,
    so an epoch's pieces rejoin exactly. A text is split once, however many pieces it gives.
    """
    own = [name for name in mix.pieces.columns if name != "doc_id"]
    by_document = mix.pieces.groupBy(struct("doc_id").alias("key"), "source", "offset")
    gathered = by_document.agg(collect_list(struct(*own)).alias("pieces"))
    texts = docs.select(struct("doc_id").alias("key"), sanitize_text())

    def cut(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            span = (piece.start + 1).cast("int"), (piece.end - piece.start).cast("int")
            text = coalesce(array_join(F.slice(words, *span), ""), "text")
            return piece.withField("text", text)

        return transform("pieces", with_text)

    is_cut = exists("pieces", lambda piece: piece.end - piece.start < piece.size)
    words = when(is_cut, regexp_extract_all("text", lit(_PADDED_WORD_PATTERN), 0))
    return _join_texts(gathered, texts).select("key.doc_id", inline(let(words, cut)))


def _join_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Give each document its text. Very many with one key go in lanes, each with its own copy."""
    n_lanes = ceil(F.count("*") / COPIES_PER_CHUNK).alias("n_lanes")
    crowds = materialize(
        documents.groupBy("key").agg(n_lanes).filter("n_lanes > 1"), "crowded-ids"
    )
    if not crowds.n_rows:
        return join_deduplicated(documents, texts, "key")
    crowds = broadcast_if_small(crowds, row_bytes=128)
    ordinary = join_deduplicated(
        documents.join(crowds, "key", "left_anti"), texts, "key"
    )
    shared = texts.join(crowds, "key").dropDuplicates(["key"])
    copies = number_copies(shared, col("n_lanes"), ["key"]).select(
        "key", "number", "text"
    )
    lane = pmod(xxhash64("source", "offset"), col("n_lanes"))
    laned = documents.join(crowds, "key").withColumn("number", lane)
    crowded = laned.join(copies.hint("merge"), ["key", "number"])
    return ordinary.unionByName(crowded.select(ordinary.columns))


def _build_source_metadata(
    totals: pa.Table, targets: np.ndarray, n_tokens: np.ndarray, block: int, seed: int
) -> pa.Table:
    """Per source: the ``n_whole`` blocks that its full epochs need, and the ``pool`` of the next.

    ``stride`` is coprime to the pool, so stepping by it from ``shift`` visits no block twice.
    """
    sizes = totals["source_size"].to_numpy()
    epochs = n_tokens // np.maximum(sizes, 1)
    n_whole = -(-epochs * sizes // block)
    pools = np.maximum((epochs + 1) * sizes // block - n_whole, 1)
    draw = random.Random(seed)
    strides = [
        next(
            stride
            for stride in count(draw.getrandbits(24))
            if math.gcd(stride, pool) == 1
        )
        for pool in pools
    ]
    return pa.table(
        {
            "party": np.arange(len(sizes)),
            "source": totals["source"],
            "source_size": sizes,
            "target": targets,
            "n_tokens": n_tokens,
            "last_epoch": epochs,
            "n_whole": n_whole,
            "pool": pools,
            "stride": pa.array(strides, pa.int64()),
            "shift": pa.array([draw.randrange(pool) for pool in pools], pa.int64()),
        }
    )


def _compute_shard_quotas(
    sources: DataFrame,
    apportion: Callable[[int], np.ndarray],
    n_slots: int,
    shard_blocks: int,
) -> DataFrame:
    """What each source gains between the apportionments up to a shard and through it."""

    def quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            held = apportion(shard * shard_blocks)
            gained = apportion(min((shard + 1) * shard_blocks, n_slots)) - held
            parties = np.flatnonzero(gained)
            first_slots = np.cumsum(gained) - gained
            columns = [parties, held[parties], gained[parties], first_slots[parties]]
            yield pa.record_batch([np.full(len(parties), shard), *columns], names)

    names = ["shard", "party", "held", "quota", "first_slot"]
    shards = sources.sparkSession.range(-(-n_slots // shard_blocks))
    schema = ", ".join(f"{name} long" for name in names)
    return shards.mapInArrow(quotas, schema).join(sources, "party")


def _select_blocks(quotas: DataFrame, block: int) -> DataFrame:
    """The block of its source's line that fills each slot, and the ``room`` for its tokens.

    A source that has used up its pool takes its last tokens from the stub that ends the epoch.
    """
    seats = quotas.withColumn("seat", expr("explode(sequence(held, held + quota - 1))"))
    drawn = "n_whole + (shift + (seat - n_whole) * stride) % pool"
    return seats.selectExpr(
        "shard",
        "first_slot + seat - held AS slot",
        "party",
        f"IF(seat < n_whole OR seat >= n_whole + pool, seat, {drawn}) AS block",
        f"least(n_tokens - seat * {block}, {block}) AS room",
    )


def _assign_source_offsets(sized: MaterializedBatch, seed: int) -> DataFrame:
    """Give each document its ``offset`` on its source's line.

    Rows that are alike find their place as one, so that no number of them can crowd a bucket.
    """
    alike = sized.rows.groupBy("doc_id", "source", "size").agg(
        F.count("*").alias("n_alike")
    )
    drawn = alike.withColumn("draw", xxhash64(lit(seed), "doc_id", "size"))
    bucket = shiftright("draw", 64 - max((sized.n_rows >> 18).bit_length(), 8))
    order = ["draw", "doc_id", "size"]
    lined = with_running_total(
        drawn, "offset", expr("size * n_alike"), "source", bucket, order
    )
    lined = number_copies(lined, col("n_alike"), ["draw"]).selectExpr(
        "doc_id", "source AS own_source", "size", "offset + number * size AS offset"
    )
    return materialize(lined, "source-lines").rows


def _split_into_blocks(lined: DataFrame, block: int) -> DataFrame:
    """Each document's overlaps with the blocks of its source's line, in every epoch in use."""
    laid = lined.filter("size > 0").withColumn(
        "epoch", expr("explode(sequence(0, last_epoch))")
    )
    laid = laid.withColumn("origin", expr("epoch * source_size + offset"))
    blocks = f"sequence(origin DIV {block}, (origin + size - 1) DIV {block})"
    return laid.withColumn("block", expr(f"explode({blocks})")).withColumns(
        {
            "position": expr(f"greatest(origin - block * {block}, 0)"),
            "start": expr(f"greatest(block * {block} - origin, 0)"),
            "end": expr(f"least((block + 1) * {block} - origin, size)"),
        }
    )
