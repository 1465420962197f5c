"""Mix sources to target weights using weighted fair queueing, implemented entirely in Spark SQL.

Each source queues its documents in shuffled order, once per allowed epoch. A document's virtual finish time is its
source's cumulative word count, including that document, divided by the source's weight. Sorting all queues by that
time interleaves them so that every segment of the mix has the target proportions. The mix is truncated at the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.frames import quoted_col, row_join_key, split_words
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.ranking import number_rows, running_totals
from tallyfit.sources.storage import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. Planning scans the texts once and then shuffles only a few numbers per document.

    ``sources`` holds each source's ``source_size``, ``weight`` and ``target``. ``schedule`` has one row for each time
    a document is sampled, with its starting word offset in ``position``.
    """

    docs: DataFrame
    identity: Column
    sizes: DataFrame
    sources: LookupTable
    schedule: DataFrame

    def report(self, key: str = "doc_id") -> DataFrame:
        """Return each input row's ``key``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        sampled = self.schedule.groupBy("serial").agg(F.sum("size").alias("taken"))
        rows = self.sources.attach(self.sizes, "source_size", "target").join(
            sampled.hint("merge"), "serial", "left"
        )
        sampled = F.coalesce("taken", F.lit(0)).alias("taken")
        return rows.select(
            F.col("identity.row.key").alias(key),
            "size",
            "source_size",
            "target",
            sampled,
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, each repeated as many times as it is sampled.

        Rows with the same key, source and text are all represented by an arbitrary one of them.
        """
        keyed_docs = self.docs.select(
            F.struct("*").alias("doc"), self.identity.alias("identity")
        )
        distinct_docs = keyed_docs.repartition("identity").dropDuplicates(["identity"])
        positions = self.schedule.select("identity", "position").hint("merge")
        return (
            distinct_docs.join(positions, "identity")
            .orderBy("position")
            .select("doc.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget_share`` times the total word count across sources, given a (source, weight) table.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.
    Documents are sampled whole and repeat only once their source is exhausted, so a source misses its target by at
    most its longest document. The mix depends on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents without words are never
    sampled. Keys may be null or duplicated, and each duplicate row counts as a separate document.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative."
        )
    identity = F.struct(
        row_join_key(key, text).alias("row"), quoted_col(source).alias("source")
    )
    word_count = F.coalesce(F.array_size(split_words(quoted_col(text))), F.lit(0)).cast(
        "long"
    )
    sizes, metrics = checkpoint_with_metrics(
        docs.select(
            identity.alias("identity"),
            word_count.alias("size"),
            F.monotonically_increasing_id().alias("serial"),
        ),
        words=F.sum("size"),
    )
    sizes = sizes.withColumn("source", F.col("identity.source"))
    budget = budget_share * (metrics["words"] or 0)
    sources = LookupTable(
        _with_targets(_join_source_weights(sizes, weights), budget, max_epochs),
        ["source"],
        "documents",
    )

    queued = (
        sources.attach(
            sizes.filter(F.col("size") > 0), "source_size", "weight", "target"
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter(F.col("epoch") * F.col("source_size") < F.col("target"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "identity"))
    )
    # Both running totals use range partitioning, so even a very large source is spread across many tasks.
    cumulative = running_totals(
        queued, ["source"], ["epoch", "draw", "serial"], served="size"
    )
    finish_times = cumulative.filter(
        F.col("served") - F.col("size") < F.col("target")
    ).select(
        "identity",
        "serial",
        "size",
        "epoch",
        "source",
        (F.col("served") / F.col("weight")).alias("finish"),
    )
    interleaved = running_totals(
        finish_times, [], ["finish", "source"], mixed="size"
    ).filter(F.col("mixed") <= budget)
    schedule = interleaved.withColumn("position", F.col("mixed") - F.col("size")).drop(
        "mixed"
    )
    return MixPlan(docs, identity, sizes, sources, schedule)


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = docs.select(quoted_col(source).alias("source")).distinct()
    numbered, _ = number_rows(sources, [F.asc_nulls_last("source")], "number")
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("number") % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    combined = sizes.select("source", "size").unionByName(
        weights.toDF("source", "weight"), allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        F.count("size").alias("documents"),
        F.sum("size").alias("source_size"),
        F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )
    return checkpoint(sources.filter(F.col("documents") > 0))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``: its weight times the virtual time that exhausts the budget, up to its epoch cap.

    The virtual time is increased until no further source reaches its cap, which takes a few passes over ``sources``.
    """
    cap = F.col("source_size") * float(max_epochs)
    virtual_time = 0.0
    while True:
        is_capped = cap <= F.col("weight") * virtual_time
        spent, weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_time = (budget - (spent or 0)) / weight if weight else virtual_time
        if next_time <= virtual_time:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * virtual_time)
            )
        virtual_time = next_time
