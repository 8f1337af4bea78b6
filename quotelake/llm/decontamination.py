"""Finding benchmark items in documents by SimHash fingerprints of item-sized windows, in SQL functions alone.

Texts are read as case-folded runs of letters and digits, and those as overlapping shingles of words. A shingle's
weight falls with the number of items that have it. A window is as many consecutive shingles as some item has,
or what is left of the text. Its similarity to an item is their weighted Jaccard index, in which every place
whose shingle no item has counts as a further shingle of the top weight.

Such foreign shingles can match nothing, so they don't vote in fingerprints, and a window in which they weigh
too much to reach the threshold gets no fingerprint. That loses no match, and spares nearly all of a corpus.
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import literal, aliased_exprs
from quotelake.llm.documents import deduplicate_texts
from quotelake.operators import joins
from quotelake.operators.joins import size_aware_lookup
from quotelake.sources.location import materialize, temporary_scratch

_WORD = r"[a-z\p{L}\p{M}\p{N}]+"

# A weighted shingle is its hash, with its weight in place of these lowest bits.
_WEIGHT_MASK = 15

_MIN_SEGMENT_LENGTH = 256


def _to_long_literal(bits: int) -> str:
    """64 bits as a SQL literal."""
    return f"({bits - (bits >> 63 << 64)}L)"


@dataclass(frozen=True)
class _Counters:
    """SimHash's 64 counters, packed side by side into ``lane_bits`` longs, followed by the sum of all weights.

    Counter ``b`` adds up the weights of the shingles whose hash has bit ``b`` set. Packed counters are added and
    subtracted like plain numbers, so those of any window are the difference of two running sums.
    """

    lane_bits: int

    @classmethod
    def holding(cls, most_weight: int) -> "_Counters":
        return cls(next(bits for bits in (16, 32, 64) if most_weight < 2 ** (bits - 2)))

    @property
    def count(self) -> int:
        return self.lane_bits + 1

    @property
    def _ones(self) -> str:
        return _to_long_literal(sum(1 << bit for bit in range(0, 64, self.lane_bits)))

    def votes(self) -> list[str]:
        """What one ``shingle`` with its ``weight`` adds to each long."""
        bits = (
            f"shiftright(shingle, {lane}) & {self._ones}"
            for lane in range(self.lane_bits)
        )
        return [*(f"({some}) * weight" for some in bits), "weight"]

    def fingerprints(self, rows: DataFrame, keys: list[str], total: str) -> DataFrame:
        """The ``keys`` of each row with its ``fingerprint``. ``total`` is SQL for its long of the number ``{n}``.

        The bits are set whose counters exceed half of all weight: a bias makes exactly these carry into a high
        bit. The longs become rows, since one expression over all of them is too large for the JVM to compile.
        """
        carry = self.lane_bits - 2
        bias = f"({2**carry - 1}L - shiftright({total.format(n=self.lane_bits)}, 1)) * {self._ones}"
        majorities = (
            f"shiftright({total.format(n='lane')} + {bias}, {carry}) & {self._ones}"
        )
        lanes = rows.selectExpr(
            "*", f"explode(sequence(0, {self.lane_bits - 1})) AS lane"
        )
        return lanes.groupBy(keys).agg(
            *aliased_exprs(fingerprint=f"bit_or(shiftleft({majorities}, lane))")
        )


@dataclass(frozen=True)
class MultiIndex:
    """Fingerprints within ``radius`` bits differ by at most ``radius // blocks`` bits in one of their blocks."""

    radius: int = 14
    blocks: int = 5

    def _bits(self) -> list[range]:
        return [
            range(*edges)
            for edges in pairwise(
                64 * block // self.blocks for block in range(self.blocks + 1)
            )
        ]

    def probes(self, most_flips: int) -> list[tuple[int, int]]:
        """Each block's mask with each way to flip up to so many of its bits."""
        return [
            (sum(1 << bit for bit in bits), sum(1 << bit for bit in flipped))
            for bits in self._bits()
            for flips in range(most_flips + 1)
            for flipped in combinations(bits, flips)
        ]

    def _keyed(self, rows: DataFrame, fingerprint: str, most_flips: int) -> DataFrame:
        masks, flips = (
            f"array({', '.join(map(_to_long_literal, values))})"
            for values in zip(*self.probes(most_flips))
        )
        probed = rows.selectExpr("*", f"posexplode({masks}) AS (probe, mask)")
        key = f"xxhash64(length, mask, ({fingerprint} & mask) ^ {flips}[probe]) AS key"
        return probed.selectExpr(*rows.columns, key)

    def join(self, windows: DataFrame, items: DataFrame, item_count: int) -> DataFrame:
        """Every window and item of equal ``length`` whose fingerprints are within the radius, at least once."""
        most_flips = self.radius // self.blocks
        index = self._keyed(items, "item_fingerprint", most_flips).drop("length")
        key_count = item_count * len(self.probes(most_flips))
        met = size_aware_lookup(
            self._keyed(windows, "fingerprint", 0), index, "key", key_count
        )
        met = met.withColumn(
            "hamming", F.expr("bit_count(fingerprint ^ item_fingerprint)")
        )
        return met.filter(F.col("hamming") <= self.radius)


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """The ``shingle`` at each ``place`` of each text, which has ``places`` of them. Fewer words make one shingle."""
    folded = "replace(lower(text), 'ß', 'ss')"
    words = texts.selectExpr(
        "doc_id", f"regexp_extract_all({folded}, {literal(_WORD)}, 0) AS words"
    )
    counted = words.selectExpr("*", f"greatest(size(words) - {width - 1}, 1) AS places")
    hashed = ", ".join(f"get(words, place + {shift})" for shift in range(width))
    placed = counted.selectExpr("*", "explode(sequence(0, places - 1)) AS place")
    return placed.selectExpr(
        "doc_id", "place", "places", f"xxhash64({hashed}) AS shingle"
    )


def _known(shingles: DataFrame, weights: DataFrame, most_weights: int) -> DataFrame:
    """The shingles that some item has, with their weights.

    If the weights are too many to broadcast, a Bloom filter of a size that isn't keeps most of the corpus out of
    the shuffle. It is a table of 64-bit masks, and a shingle has three bits in one of them.
    """
    if most_weights > joins.MAX_BROADCAST_KEYS:
        slot = f"pmod(shiftright(shingle, 18), {joins.MAX_BROADCAST_KEYS})"
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        masks = weights.groupBy(*aliased_exprs(slot=slot)).agg(
            *aliased_exprs(mask=f"bit_or({bits})")
        )
        probed = shingles.selectExpr("*", f"{slot} AS slot").join(
            F.broadcast(masks), "slot"
        )
        shingles = probed.filter(f"(({bits}) & ~mask) = 0").select(shingles.columns)
    return size_aware_lookup(shingles, weights, "shingle", most_weights)


def _build_segments(
    known: DataFrame, counters: _Counters, segment_length: int, longest_item: int
) -> DataFrame:
    """The known shingles of each stretch of a text as arrays, with enough overlap for windows that start in it.

    ``sums`` has the running counters before each shingle and after the last. ``ranks`` tells for each place from
    the first known one on how many are known up to there.
    """
    own = f"place DIV {segment_length}"
    earlier = f"greatest(place - {longest_item - 1}, 0) DIV {segment_length}"
    so_far = (
        "OVER (PARTITION BY doc_id, segment ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    running = ", ".join(f"sum({vote}) {so_far}" for vote in counters.votes())
    to_next = "coalesce(get(hits, i + 1).place - h.place, 1)"
    return (
        known.selectExpr("*", f"explode(sequence({earlier}, {own})) AS segment")
        .selectExpr(
            "doc_id",
            "segment",
            "places",
            f"struct(place, weighted, array({running}) AS sums) AS hit",
        )
        .groupBy("doc_id", "segment", "places")
        .agg(*aliased_exprs(hits="sort_array(collect_list(hit))"))
        .select(
            "doc_id",
            "segment",
            "places",
            *aliased_exprs(
                starts="hits.place",
                shingles="hits.weighted",
                sums=f"concat(array_repeat(0L, {counters.count}), flatten(hits.sums))",
                ranks=f"flatten(transform(hits, (h, i) -> array_repeat(i + 1, {to_next})))",
            ),
        )
    )


def _fingerprint_windows(
    segments: DataFrame,
    counters: _Counters,
    segment_length: int,
    lengths: list[int],
    top_weight: int,
    threshold: float,
) -> DataFrame:
    """The fingerprint of every window that could reach the threshold; it holds the known shingles ``low`` to ``high``.

    Windows start at known shingles only, since moving a window's start up to one never lowers its similarity.
    """
    total = f"(sums[high * {counters.count} + {{n}}] - sums[low * {counters.count} + {{n}}])"
    known_weight = total.format(n=counters.lane_bits)
    windows = (
        segments.repartition("doc_id", "segment")
        .selectExpr("*", "posexplode(starts) AS (low, start)")
        .filter(f"start DIV {segment_length} = segment")
        .selectExpr("*", f"explode(array({', '.join(map(str, lengths))})) AS length")
        .selectExpr(
            "*", "ranks[least(start + length - starts[0], size(ranks)) - 1] AS high"
        )
        .selectExpr(
            "*",
            f"(least(length, places - start) - (high - low)) * {top_weight}L AS foreign_weight",
        )
        .filter(f"{known_weight} / ({known_weight} + foreign_weight) >= {threshold}D")
    )
    keys = ["doc_id", "segment", "start", "length", "low", "high", "foreign_weight"]
    return counters.fingerprints(windows, keys, total)


def _best_window_expr() -> str:
    """Of the candidate ``windows`` in a segment's ``shingles``, the first of those most like ``item_shingles``."""

    def weight_of(operation: str) -> str:
        shingles = (
            f"{operation}(slice(shingles, w.low + 1, w.high - w.low), item_shingles)"
        )
        return f"aggregate({shingles}, 0L, (total, s) -> total + (s & {_WEIGHT_MASK}))"

    similarity = f"{weight_of('array_intersect')} / ({weight_of('array_union')} + w.foreign_weight)"
    return f"array_max(transform(windows, w -> struct({similarity} AS similarity, -w.start AS back, w.hamming)))"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """The pairs of a document and an item of ``benchmark`` (``item_id``, ``text``) that it holds.

    A pair is found if a window's fingerprint is within the radius of ``index`` and its similarity reaches
    ``threshold``. A copy of the item's words always is. At a similarity of just 0.8, the default radius
    misses a window about three times in a thousand.

    Returns ``doc_id``, ``item_id``, and the ``similarity``, ``start_word`` (from 0) and ``hamming`` distance of the
    best window, the first among equals. An item with fewer than ``width`` words matches only a text of just these
    words. Null or wordless texts match nothing. On both sides, rows without an id take no part, the greatest text
    stands for rows that share one, and an empty table gives no rows.
    """
    with temporary_scratch(docs.sparkSession, "benchmark") as scratch:
        item_texts = deduplicate_texts(
            benchmark.selectExpr("item_id AS doc_id", "text")
        ).filter(F.col("text").rlike(_WORD))
        item_shingles = materialize(
            _explode_shingles(item_texts, width), "item-shingles", scratch
        )
        items_by_length = dict(
            item_shingles.filter("place = 0").groupBy("places").count().collect()
        ) or {1: 0}
        item_count = sum(items_by_length.values())
        longest_item = max(items_by_length)
        shingle_count = sum(length * count for length, count in items_by_length.items())

        top_weight = min(math.floor(math.log2(1 + item_count) + 0.5), _WEIGHT_MASK)
        weight = f"least(floor(log2(1 + {item_count} / count(DISTINCT doc_id)) + 0.5), {_WEIGHT_MASK})"
        weights = item_shingles.groupBy("shingle").agg(*aliased_exprs(weight=weight))
        weights = weights.selectExpr(
            "*", f"(shingle & ~{_WEIGHT_MASK}L) | weight AS weighted"
        )
        weights = materialize(weights, "weights", scratch)

        segment_length = max(2 * longest_item, _MIN_SEGMENT_LENGTH)
        counters = _Counters.holding((segment_length + longest_item) * top_weight)
        totals = ", ".join(f"sum({vote})" for vote in counters.votes())
        items = (
            size_aware_lookup(item_shingles, weights, "shingle", shingle_count)
            .groupBy(*aliased_exprs(item_id="doc_id", length="places"))
            .agg(
                *aliased_exprs(
                    sums=f"array({totals})", item_shingles="collect_set(weighted)"
                )
            )
        )
        items = materialize(items, "items", scratch)
        indexed = counters.fingerprints(items, ["item_id", "length"], "sums[{n}]")

        known = _known(
            _explode_shingles(deduplicate_texts(docs), width), weights, shingle_count
        )
        segments = materialize(
            _build_segments(known, counters, segment_length, longest_item),
            "segments",
            scratch,
        )
        windows = _fingerprint_windows(
            segments,
            counters,
            segment_length,
            sorted(items_by_length),
            top_weight,
            threshold,
        )
        candidates = (
            index.join(
                windows,
                indexed.withColumnRenamed("fingerprint", "item_fingerprint"),
                item_count,
            )
            .groupBy("doc_id", "segment", "item_id")
            .agg(
                *aliased_exprs(
                    windows="collect_set(struct(start, low, high, foreign_weight, hamming))"
                )
            )
            .join(
                segments.select("doc_id", "segment", "shingles"), ["doc_id", "segment"]
            )
        )
        matches = (
            size_aware_lookup(
                candidates,
                items.select("item_id", "item_shingles"),
                "item_id",
                shingle_count,
            )
            .groupBy("doc_id", "item_id")
            .agg(*aliased_exprs(best=f"max({_best_window_expr()})"))
            .selectExpr(
                "doc_id",
                "item_id",
                "best.similarity",
                "-best.back AS start_word",
                "best.hamming",
            )
            .filter(F.col("similarity") >= threshold)
        )
        return materialize(matches, "benchmark-matches")
