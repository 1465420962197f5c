"""Tags that items hold together: frequent pairs, suggestions and families."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.operators.components import connected_components
from tallyfit.operators.lookup import (
    LookupTable,
    broadcast_if_small,
    salted_join,
    with_group_aggregates,
)
from tallyfit.operators.ranking import first_row_per_group, top_per_group
from tallyfit.operators.relational import get_shuffle_partitions
from tallyfit.sources.storage import checkpoint

# Tag lists longer than this are cut into blocks of about this length.
TAGS_PER_BLOCK = 512


class Cooccurrence:
    """Exact counts of the tag pairs that at least ``min_items`` items hold.

    Pairs are formed only between blocks of bounded length, and each task adds its own up before the shuffle.
    Tags too rare to reach ``min_items`` go first, and equal blocks are paired once for all their items.
    Each tag's longest lists propose no pairs at all: they only confirm pairs that shorter lists have proposed.
    """

    def __init__(
        self,
        holdings: DataFrame,
        item: str,
        min_items: int = 3,
        block_tags: int = TAGS_PER_BLOCK,
    ):
        """``holdings`` has one row per ``item`` and ``tag``."""
        self.item = item
        self.min_items = min_items
        self.block_tags = block_tags
        self.holdings = checkpoint(holdings.select(item, "tag"))
        self.tags = LookupTable(
            self.holdings.groupBy("tag").agg(F.count("*").alias("holders")),
            ["tag"],
            "holders",
        )
        lengths = self.holdings.groupBy(item).agg(F.count("*").alias("length"))
        self.items = LookupTable(lengths, [item], "length", longest=F.max("length"))

    def pairs(self) -> DataFrame:
        """Each ``tag_a`` < ``tag_b`` with ``together``, ``holders_a``, ``holders_b``, ``jaccard`` and ``lift``."""
        pairs = checkpoint(
            self._count_pairs().filter(F.col("together") >= self.min_items)
        )
        for side in "ab":
            pairs = self.tags.attach(
                pairs, F.col("holders").alias(f"holders_{side}"), on=[f"tag_{side}"]
            )
        together, a, b = (
            F.col(name).cast("double")
            for name in ("together", "holders_a", "holders_b")
        )
        return pairs.withColumns(
            {
                "jaccard": together / (a + b - together),
                "lift": together * self.items.size / (a * b),
            }
        )

    def suggestions(self, min_confidence: float = 0.25, k: int = 3) -> DataFrame:
        """Per item, the ``k`` tags it lacks that most often accompany a tag it holds, with that ``confidence``."""
        directions = [
            F.struct(
                F.col(f"tag_{held}").alias("tag"),
                F.col(f"tag_{implied}").alias("implied"),
                (F.col("together") / F.col(f"holders_{held}")).alias("confidence"),
            )
            for held, implied in ("ab", "ba")
        ]
        rules = (
            self.pairs()
            .select(F.inline(F.array(*directions)))
            .filter(F.col("confidence") >= min_confidence)
        )
        # A rule without exceptions only reaches items that hold its tag already.
        rules = checkpoint(rules.filter(F.col("confidence") < 1))
        # Each tag that can be suggested also implies itself, so a confidence of 1 marks it as held.
        own = rules.select(
            F.col("implied").alias("tag"), "implied", F.lit(1.0).alias("confidence")
        ).distinct()

        def reached(holdings: DataFrame) -> DataFrame:
            applied = salted_join(
                holdings.select(self.item, "tag"), rules.unionByName(own), "tag"
            )
            return applied.select(
                self.item, F.col("implied").alias("tag"), "confidence"
            )

        def best(candidates: DataFrame) -> DataFrame:
            strongest = first_row_per_group(
                candidates, [self.item, "tag"], [F.desc("confidence")]
            )
            lacking = strongest.filter(F.col("confidence") < 1)
            return top_per_group(lacking, [self.item], [F.desc("confidence"), "tag"], k)

        def in_one_shuffle(holdings: DataFrame) -> DataFrame:
            return best(
                reached(holdings).repartition(
                    get_shuffle_partitions(holdings), self.item
                )
            )

        if self._long_items is None:
            return in_one_shuffle(self.holdings)
        # A long list may reach most rules, so its candidates are spread by tag before the best of them meet.
        sized = self._long_items.attach(self.holdings, "length", how="left")
        short_lists = sized.filter(F.isnull("length"))
        long_lists = sized.dropna(subset="length")
        return in_one_shuffle(short_lists).unionByName(best(reached(long_lists)))

    def families(self, min_jaccard: float = 0.25) -> DataFrame:
        """Every tag with its ``family``, named after its first tag, and the ``family_size``."""
        links = (
            self.pairs()
            .filter(F.col("jaccard") >= min_jaccard)
            .select("tag_a", "tag_b")
        )
        members = connected_components(links).withColumnRenamed("node", "tag")
        named = with_group_aggregates(
            members, ["component"], family=F.min("tag"), family_size=F.count("*")
        )
        return self.tags.table.join(named.hint("merge"), "tag", "left").select(
            "tag",
            F.coalesce("family", "tag").alias("family"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
        )

    @cached_property
    def _long_items(self) -> LookupTable | None:
        """The items whose lists are longer than a block, if there are any."""
        if (self.items.measures["longest"] or 0) <= self.block_tags:
            return None
        return LookupTable(
            self.items.table.filter(F.col("length") > self.block_tags),
            [self.item],
            "length",
        )

    def _count_pairs(self) -> DataFrame:
        frequent = self.tags.attach(self.holdings, "holders").filter(
            F.col("holders") >= self.min_items
        )
        if self._long_items is None:
            return _count_block_pairs(self._whole_tiles(frequent))

        sized = self._long_items.attach(frequent, "length", how="left")
        short_lists = sized.filter(F.isnull("length"))
        long_lists = checkpoint(sized.dropna(subset="length"))

        # Of min_items holders of a pair, the shortest is set aside for neither tag, so it proposes the pair.
        longest = top_per_group(
            long_lists, ["tag"], [F.desc("length"), self.item], self.min_items - 1
        )
        set_aside = broadcast_if_small(longest.select(self.item, "tag"))
        proposing = long_lists.join(set_aside, [self.item, "tag"], "left_anti")
        proposed = checkpoint(
            _count_block_pairs(
                self._whole_tiles(short_lists).unionByName(self._block_tiles(proposing))
            )
        )

        counts = proposed.unionByName(
            self._confirmations(proposed, set_aside, long_lists)
        )
        return counts.groupBy("tag_a", "tag_b").agg(F.sum("together").alias("together"))

    def _whole_tiles(self, holdings: DataFrame) -> DataFrame:
        """Each different short list paired with itself, with the ``count`` of items that have it."""
        lists = holdings.groupBy(self.item).agg(_collect_sorted_tags().alias("tags"))
        return lists.groupBy("tags").count().withColumn("others", F.col("tags"))

    def _block_tiles(self, holdings: DataFrame) -> DataFrame:
        """Every ordered pair of one long list's blocks, with the ``count`` of items that have both."""
        n_blocks = F.ceil(F.col("length") / self.block_tags)
        blocks = holdings.groupBy(
            self.item,
            n_blocks.alias("n_blocks"),
            F.pmod(F.xxhash64("tag"), n_blocks).alias("block"),
        ).agg(_collect_sorted_tags().alias("tags"))
        copies = blocks.select(
            self.item,
            "block",
            F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("partner"),
            "tags",
        )
        partners = copies.toDF(self.item, "partner", "block", "others")
        return (
            copies.join(partners.hint("merge"), [self.item, "block", "partner"])
            .groupBy("tags", "others")
            .count()
        )

    def _confirmations(
        self, proposed: DataFrame, set_aside: DataFrame, long_lists: DataFrame
    ) -> DataFrame:
        """One count for each list that is set aside for one tag of a proposed pair and also holds the other."""
        sides = proposed.select(
            "tag_a", "tag_b", F.explode(F.array("tag_a", "tag_b")).alias("tag")
        )
        other = F.when(F.col("tag") == F.col("tag_a"), F.col("tag_b")).otherwise(
            F.col("tag_a")
        )
        asked = salted_join(sides, set_aside, "tag").withColumn("tag", other)
        holding = asked.join(long_lists.hint("merge"), [self.item, "tag"], "left_semi")
        confirmed = holding.select("tag_a", "tag_b", self.item).distinct()
        return confirmed.select("tag_a", "tag_b", F.lit(1).alias("together"))


def _collect_sorted_tags() -> Column:
    return F.sort_array(F.collect_list("tag"))


def _count_block_pairs(tiles: DataFrame) -> DataFrame:
    """Count the pairs between the blocks ``tags`` and ``others``, each ``count`` times."""
    # Tiles are few bytes but much work, so they are dealt out to all tasks.
    dealt = tiles.repartition(
        get_shuffle_partitions(tiles), F.xxhash64("tags", "others")
    )
    firsts = dealt.select(F.explode("tags").alias("tag_a"), "others", "count")
    pairs = firsts.withColumn("tag_b", F.explode("others")).filter(
        F.col("tag_a") < F.col("tag_b")
    )
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("count").alias("together"))
