"""Exact overlaps between products that share baskets, without listing the pairs of huge baskets.

A *basket* is any set of products: an order, or everything one user clicked. A crawler's basket can
hold the whole catalogue, so its pairs cannot be listed; nor may it be left out.

The *narrow* baskets, as many as a budget allows that is linear in the input, list their pairs. In
the *wide* ones, two products meet only if an upper bound on their overlap could still make them a
wanted pair. Those bounds are applied to single products before any pair is formed, and lose none.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickrank.operators.graph import connected_components
from clickrank.operators.hot_keys import lookup_join, salted_join
from clickrank.operators.ordering import top_k_per_group
from clickrank.operators.rows import filter_not_null, repartition_by_keys, stack
from clickrank.storage import materialize, materialized

# Takes the shared baskets and the two sizes. It must be symmetric, and stay true as the overlap
# grows or a size shrinks.
Condition = Callable[[Column, Column, Column], Column]

_PAIR_COLUMNS = ["left", "left_size", "right", "right_size"]
_TILE_KEYS = ["basket", "left_chunk", "right_chunk"]
_FINGERPRINT_COLUMNS = ["first_half", "second_half"]


class OverlapLimits(NamedTuple):
    """Bounds on the work. They change how overlaps are found, never which."""

    pairs_per_row: int = 64
    tile_size: int = 128
    huddle_size: int = 16


DEFAULT_LIMITS = OverlapLimits()


class Baskets:
    """The distinct products of each basket, apart from those in fewer than ``min_size`` baskets.

    Pairs are ``left, left_size, right, right_size``, where a size is a product's number of baskets.
    Unless a method says otherwise, the left product is the smaller by size and then by id.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket: str,
        min_size: int = 1,
        limits: OverlapLimits = DEFAULT_LIMITS,
    ):
        members = _build_memberships(rows, basket, min_size)
        is_wide = _wide_basket_condition(members, limits)
        self._limits = limits
        self._narrow = members if is_wide is None else members.filter(~is_wide)
        self._wide = (
            None
            if is_wide is None
            else materialize(_add_wide_basket_counts(members.filter(is_wide)))
        )

    def overlapping_pairs(self, keep: Condition) -> DataFrame:
        """The wanted pairs, with the number of baskets ``shared``."""
        found = self._wanted(_count_shared_baskets(self._narrow_meetings()), keep)
        if self._wide is None:
            return found
        return _max_shared_per_pair(
            found, self._wanted(self.wide_candidates(keep), keep)
        )

    def occurrences(self, keep: Condition) -> DataFrame:
        """A pair and a ``basket`` for all baskets of each wanted pair, and of some other pairs."""
        if self._wide is None:
            return self._narrow_meetings()
        in_narrow = materialize(self._narrow_meetings())
        candidates = _max_shared_per_pair(
            _count_shared_baskets(in_narrow), self.wide_candidates(keep)
        )
        in_wide = self._in_wide_baskets(candidates, keep).filter("is_shared")
        return in_narrow.unionByName(in_wide.select(*in_narrow.columns))

    def components(self, keep: Condition) -> DataFrame:
        """The :func:`connected_components` of the wanted pairs, which need not all be found.

        A wide basket's products are first compared in small huddles. Where links are dense, that
        joins nearly all of them, and only the rest have to meet the whole basket.
        """
        links = self._wanted(
            _count_shared_baskets(self._narrow_meetings()), keep
        ).select("left", "right")
        if self._wide is None:
            return connected_components(links)
        first = materialize(
            connected_components(links.union(self._links_in_huddles(keep)))
        )
        known = first.select("node", "component")
        return connected_components(known.union(self._links_of_strays(keep, known)))

    def closest_partners(self, min_shared: int, k: int) -> DataFrame:
        """For each ``left`` product, exactly its ``k`` closest by cosine, with ``rank_no``."""

        def enough(shared: Column, *_: Column) -> Column:
            return shared >= min_shared

        def best(pairs: DataFrame) -> DataFrame:
            return top_k_per_group(
                pairs, ["left"], [_similarity_sort_key("shared").desc(), "right"], k
            )

        found = best(
            _symmetrize_pairs(
                self._wanted(_count_shared_baskets(self._narrow_meetings()), enough)
            )
        )
        if self._wide is None:
            return found
        found = materialize(found)
        rivals = _count_shared_baskets(self._rivals(found, min_shared, k)).filter(
            enough(col("shared"))
        )
        return best(
            _max_shared_per_pair(found.drop("rank_no"), best(rivals).drop("rank_no"))
        )

    def wide_candidates(self, keep: Condition) -> DataFrame:
        """The pairs that may be wanted for their wide baskets alone, by prefix filtering."""
        return self._candidates(self._wide, self._wide, keep)

    def _narrow_meetings(self) -> DataFrame:
        """Each pair of each narrow basket. A basket is dealt into chunks, and a tile is two."""
        chunks = ceil(col("width") / self._limits.tile_size)
        dealt = self._narrow.select(
            "basket",
            struct("size", "item").alias("member"),
            pmod(xxhash64("item"), chunks).alias("chunk"),
            explode(sequence(lit(0), chunks - 1)).alias("other"),
        ).withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )

        def side(chunk: str) -> Column:
            return collect_list(when(col("chunk") == col(chunk), col("member")))

        ascending = expr("a.size < b.size OR a.size = b.size AND a.item < b.item")

        def pick(field: str, first: str, second: str) -> Column:
            return when(ascending, col(first)[field]).otherwise(col(second)[field])

        return (
            repartition_by_keys(dealt, "basket", "low", "high")
            .groupBy("basket", "low", "high")
            .agg(side("low").alias("lows"), side("high").alias("highs"))
            .withColumn("a", explode("lows"))
            .withColumn("b", explode("highs"))
            .filter(ascending | (col("low") < col("high")))
            .select(
                "basket",
                pick("item", "a", "b").alias("left"),
                pick("size", "a", "b").alias("left_size"),
                pick("item", "b", "a").alias("right"),
                pick("size", "b", "a").alias("right_size"),
            )
        )

    def _candidates(
        self, lefts: DataFrame, rights: DataFrame, keep: Condition
    ) -> DataFrame:
        """Pairs of a left and a larger right member that could be wanted if they first meet here.

        They then share no more than remains of either. The smaller product must so be wanted with
        an equal, and the larger with a subset of itself, which rules out most of a huge basket.
        """
        remaining = col("remaining")
        size = col("size")
        met = _meetings(
            lefts.filter(keep(remaining, size, size)),
            rights.filter(keep(remaining, remaining, size)),
            self._limits.tile_size,
        )
        most = least("left_remaining", "right_remaining")
        ordered = expr(
            "left_size < right_size OR left_size = right_size AND left < right"
        )
        possible = met.filter(ordered & keep(most, col("left_size"), col("right_size")))
        return (
            possible.select(*_PAIR_COLUMNS)
            .distinct()
            .withColumn("shared", lit(0).cast("bigint"))
        )

    def _wanted(self, pairs: DataFrame, keep: Condition) -> DataFrame:
        """Add the wide baskets to what distinct pairs have ``shared``, and keep the wanted ones."""
        if self._wide is not None:
            tried = self._in_wide_baskets(pairs, keep).groupBy(*_PAIR_COLUMNS)
            pairs = tried.agg((F.max("shared") + count_if("is_shared")).alias("shared"))
        return pairs.filter(keep(col("shared"), col("left_size"), col("right_size")))

    def _in_wide_baskets(self, pairs: DataFrame, keep: Condition) -> DataFrame:
        """For pairs that may yet be wanted: whether each wide basket of the left ``is_shared``."""
        of_left = self._wide.select(col("item").alias("left"), "basket", "n_wide")
        of_right = self._wide.select("item", "basket", lit(True))
        most = least(col("shared") + zeroifnull("n_wide"), "left_size")
        return (
            salted_join(materialize(pairs), of_left, "left", how="left")
            .filter(keep(most, col("left_size"), col("right_size")))
            .join(
                of_right.toDF("right", "basket", "is_shared"),
                ["right", "basket"],
                "left",
            )
        )

    def _links_in_huddles(self, keep: Condition) -> DataFrame:
        huddles = ceil(col("width") / self._limits.huddle_size)
        huddle = xxhash64("basket", pmod(xxhash64("basket", "item"), huddles))
        huddled = self._wide.withColumn("basket", huddle)
        return self._wanted(self._candidates(huddled, huddled, keep), keep).select(
            "left", "right"
        )

    def _links_of_strays(self, keep: Condition, components: DataFrame) -> DataFrame:
        """The links that reach a product outside the largest component of its basket."""
        placed = salted_join(
            self._wide, components.toDF("item", "component"), "item", how="left"
        )
        placed = placed.withColumn("component", coalesce("component", "item"))
        sizes = placed.groupBy("basket", "component").count()
        largest = sizes.groupBy("basket").agg(
            max_by("component", "count").alias("largest")
        )
        members = materialize(
            lookup_join(placed, largest, "basket", skewed_like=self._wide)
        )
        strays = members.filter("component != largest")
        joined = members.filter("component = largest")
        candidates = stack(
            self._candidates(strays, members, keep),
            self._candidates(joined, strays, keep),
        )
        return self._wanted(candidates.distinct(), keep).select("left", "right")

    def _rivals(self, found: DataFrame, min_shared: int, k: int) -> DataFrame:
        """Meetings in wide baskets with partners that could displace one of the ``k`` found.

        Products in exactly the same wide baskets are interchangeable there, so the smallest few
        stand in for them: one more than ``k``, since a product may be among its own stand-ins.
        """
        members = self._wide.filter(col("n_wide") >= min_shared)
        halves = [
            bit_xor(xxhash64(lit(half), "basket")).alias(half)
            for half in _FINGERPRINT_COLUMNS
        ]
        classes = members.groupBy("item", "size").agg(*halves)
        stand_ins = top_k_per_group(
            classes, _FINGERPRINT_COLUMNS, ["size", "item"], k + 1
        ).select("item")
        partners = lookup_join(members, stand_ins, "item")

        reach = partners.groupBy("basket").agg(
            F.max(_similarity_sort_key("n_wide", "size")).alias("reach")
        )
        bars = found.filter(col("rank_no") == k).select(
            "left", _similarity_sort_key("shared")
        )
        barred = lookup_join(
            members, bars.toDF("item", "bar"), "item", how="left"
        ).fillna({"bar": 0})
        seekers = lookup_join(barred, reach, "basket", skewed_like=members).filter(
            "bar <= reach"
        )
        most = least("left_n_wide", "right_n_wide")
        met = _meetings(
            seekers.filter("bar <= n_wide"), partners, self._limits.tile_size
        )
        return met.filter("left != right").filter(
            _similarity_sort_key(most) >= col("left_bar")
        )


def _build_memberships(rows: DataFrame, basket: str, min_size: int) -> DataFrame:
    """Distinct ``item, basket`` rows, with the item's ``size`` and the basket's ``width``."""
    listed = (
        filter_not_null(rows, "product_id", basket)
        .select("product_id", basket)
        .toDF("item", "basket")
    )
    with materialized(listed.distinct()) as members:
        sizes = members.groupBy("item").agg(F.count("*").alias("size"))
        sized = lookup_join(members, sizes.filter(col("size") >= min_size), "item")
        widths = sized.groupBy("basket").agg(F.count("*").alias("width"))
        return materialize(lookup_join(sized, widths, "basket", skewed_like=members))


def _wide_basket_condition(members: DataFrame, limits: OverlapLimits) -> Column | None:
    """Which baskets lie beyond the budget, if any. Widths are judged in 64 bands at the most."""
    bands = members.groupBy(ceil(log2("width"))).agg(
        F.min("width").alias("width"),
        F.count("*").alias("rows"),
        F.sum((col("width") - 1) / 2).alias("pairs"),
    )
    narrowest_first = sorted(bands.collect(), key=lambda band: band.width)
    budget = limits.pairs_per_row * sum(band.rows for band in narrowest_first)
    for band in narrowest_first:
        budget -= band.pairs
        if budget < 0:
            return col("width") >= band.width
    return None


def _add_wide_basket_counts(members: DataFrame) -> DataFrame:
    """Add the item's ``n_wide`` baskets, and how many are ``remaining`` from this to the widest."""
    of_item = Window.partitionBy("item")
    remaining = (
        row_number().over(of_item.orderBy(desc("width"), "basket")).cast("bigint")
    )
    return members.withColumns(
        {"remaining": remaining, "n_wide": F.count("*").over(of_item)}
    )


def _meetings(lefts: DataFrame, rights: DataFrame, tile_size: int) -> DataFrame:
    """Every left with every right member of the same basket, in tiles of bounded size."""
    sides = stack(
        lefts.select("basket", lit(True).alias("is_left")), rights.select("basket")
    )
    n_lefts = F.count("is_left")
    grids = sides.groupBy("basket").agg(
        ceil(n_lefts / tile_size).alias("left_chunks"),
        ceil((F.count("*") - n_lefts) / tile_size).alias("right_chunks"),
    )
    grids = materialize(grids.filter("left_chunks > 0 AND right_chunks > 0"))

    def dealt(members: DataFrame, side: str, other: str) -> DataFrame:
        described = (name for name in members.columns if name not in ("basket", "item"))
        tiled = lookup_join(members, grids, "basket").select(
            "basket",
            col("item").alias(side),
            *(col(name).alias(f"{side}_{name}") for name in described),
            pmod(xxhash64("item"), f"{side}_chunks").alias(f"{side}_chunk"),
            explode(sequence(lit(0), col(f"{other}_chunks") - 1)).alias(
                f"{other}_chunk"
            ),
        )
        return repartition_by_keys(tiled, *_TILE_KEYS)

    return dealt(lefts, "left", "right").join(
        dealt(rights, "right", "left"), _TILE_KEYS
    )


def _count_shared_baskets(meetings: DataFrame) -> DataFrame:
    return meetings.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def _max_shared_per_pair(*found: DataFrame) -> DataFrame:
    """A pair that is found through wide baskets too lacks its narrow ones there."""
    return stack(*found).groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    mirrored = [
        col(other).alias(name)
        for name, other in zip(_PAIR_COLUMNS, _PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2])
    ]
    return pairs.select(
        inline(array(struct(*_PAIR_COLUMNS), struct(*mirrored))), "shared"
    )


def _similarity_sort_key(shared: Column | str, size: str = "right_size") -> Column:
    """The same order as the cosine's, but without a square root to blur exact ties."""
    count = (col(shared) if isinstance(shared, str) else shared).cast("double")
    return count * count / col(size)
