"""Counting and ranking the tags in multi-valued fields such as ``rock; pop``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName
from tallyfit.functions.text import parse_tags, split_raw_tags
from tallyfit.operators.lookup import with_group_aggregates
from tallyfit.operators.ranking import top_per_group, top_k_rows
from tallyfit.operators.relational import filter_nonempty
from tallyfit.sources.storage import checkpoint


def explode_tags(
    df: DataFrame, column: str, sep: str = ";", trim: bool = True
) -> DataFrame:
    """Explode to one row per non-empty ``tag``, keeping all columns. Without ``trim``, " rock" and "rock" differ."""
    exploded = df.withColumn("tag", F.explode(split_raw_tags(column, sep)))
    return filter_nonempty(
        exploded.withColumn("tag", F.trim("tag")) if trim else exploded, "tag"
    )


def tag_counts(
    df: DataFrame, column: str, sep: str = ";", trim: bool = True
) -> DataFrame:
    """Count the ``occurrences`` of each tag, including duplicates within a row."""
    return (
        explode_tags(df, column, sep, trim)
        .groupBy("tag")
        .agg(F.count("*").alias("occurrences"))
    )


def top_tags(counts: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequent tags with their ``tag_rank``, breaking ties in code point order."""
    return top_k_rows(counts, [F.desc("occurrences"), "tag"], k, "tag_rank")


def top_items_per_tag(
    df: DataFrame,
    column: str,
    order: Sequence[ColumnOrName],
    n_tags: int = 10,
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` rows by ``order`` for each of the ``n_tags`` most frequent tags."""
    exploded = df.withColumn("tag", F.explode(F.array_distinct(parse_tags(column))))
    frequent_tags = F.broadcast(top_tags(tag_counts(df, column), n_tags))
    return top_per_group(exploded.join(frequent_tags, "tag"), ["tag"], order, k)


def holdings(
    df: DataFrame, item: str, column: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per item and tag. An item may span multiple input rows.

    Each output row has the tag's ``occurrences`` for that item and the item's maximum of each measure.
    """
    items = df.select(item, column, *measures)
    if measures:
        with_max = with_group_aggregates(
            items, [item], **{f"_{name}": F.max(name) for name in measures}
        )
        items = with_max.select(
            item, column, *(F.col(f"_{name}").alias(name) for name in measures)
        )
    return (
        explode_tags(items, column)
        .groupBy(item, "tag", *measures)
        .agg(F.count("*").alias("occurrences"))
    )


def build_tag_table(
    df: DataFrame, item: str, sources: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Unpivot and explode named tag fields into ``(item, source, tag, first_position, occurrences)`` rows."""
    fields = [
        F.struct(F.lit(name).alias("source"), parse_tags(field).alias("tags"))
        for name, field in sources.items()
    ]
    tags = df.select(item, F.inline(F.array(*fields))).select(
        item, "source", F.posexplode("tags").alias("position", "tag")
    )
    return tags.groupBy(item, "source", "tag").agg(
        (F.min("position") + 1).alias("first_position"),
        F.count("*").alias("occurrences"),
    )


def source_agreement(df: DataFrame, item: str, first: str, second: str) -> DataFrame:
    """Count ``in_both``, ``only_first`` and ``only_second`` per lowercased tag, over items tagged in both fields."""
    fields = df.select(
        item,
        F.posexplode(F.array(F.lower(first), F.lower(second))).alias("field", "tags"),
    )
    item_tags = checkpoint(
        explode_tags(fields, "tags")
        .groupBy(item, "tag")
        .agg(
            F.bool_or(F.col("field") == 0).alias("in_first"),
            F.bool_or(F.col("field") == 1).alias("in_second"),
        )
    )
    flagged = with_group_aggregates(
        item_tags, [item], has_both=F.bool_or("in_first") & F.bool_or("in_second")
    )
    overlap_count = F.count_if(F.col("in_first") & F.col("in_second"))
    return (
        flagged.filter("has_both")
        .groupBy("tag")
        .agg(
            overlap_count.alias("in_both"),
            F.count_if(~F.col("in_second")).alias("only_first"),
            F.count_if(~F.col("in_first")).alias("only_second"),
            (overlap_count / F.count("*")).alias("agreement"),
        )
    )


def group_tag_counts(
    df: DataFrame, group: str, item: str, column: str, measure: str
) -> DataFrame:
    """Return the distinct ``item_count``, the ``top_item`` and its ``top_measure`` for each group and tag.

    The top item is chosen by descending measure, nulls last, with ties broken by ascending item.
    """
    item_tags = (
        explode_tags(df, column)
        .groupBy(group, "tag", item)
        .agg(F.max(measure).alias(measure))
    )
    sort_key = F.struct(F.col(measure).isNull(), -F.col(measure).cast("double"), item)
    return item_tags.groupBy(group, "tag").agg(
        F.count("*").alias("item_count"),
        F.min_by(item, sort_key).alias("top_item"),
        F.max(measure).alias("top_measure"),
    )


def build_tag_features(
    df: DataFrame, item: str, column: str, k: int = 100, measures: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of per-item ``features`` and measure maxima, and the top ``k`` tags by item count.

    The features are a multi-hot encoding of those tags, followed by ``ln(1 + the item's distinct tag count)``.
    """
    max_exprs = [F.max(name).alias(name) for name in measures]
    exploded = df.select(
        item, *measures, F.explode_outer(parse_tags(column)).alias("tag")
    )
    item_tags = checkpoint(
        exploded.groupBy(item, "tag").agg(*max_exprs)
        if measures
        else exploded.distinct()
    )
    item_counts = item_tags.dropna(subset="tag").groupBy("tag").count()
    vocabulary = [
        row.tag
        for row in item_counts.orderBy(F.desc("count"), "tag").limit(k).collect()
    ]
    profiles = item_tags.groupBy(item).agg(
        F.collect_list(F.when(F.col("tag").isin(vocabulary), F.col("tag"))).alias(
            "leading"
        ),
        F.log1p(F.count("tag")).alias("breadth"),
        *max_exprs,
    )
    multi_hot = F.transform(
        F.lit(vocabulary).cast("array<string>"),
        lambda tag: F.array_contains("leading", tag),
    )
    features = F.array_append(multi_hot.cast("array<double>"), F.col("breadth"))
    return profiles.select(item, features.alias("features"), *measures), vocabulary
