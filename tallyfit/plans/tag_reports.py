"""Reports on the tags that listeners assign to artists.

Unless a job says otherwise, tags are parsed by splitting ``tags_lastfm`` on semicolons and trimming spaces, with
case preserved. An artist's tags are the union of the tags on all rows with its ``mbid``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators import sketches, tags, tfidf
from tallyfit.operators.cooccurrence import Cooccurrence
from tallyfit.operators.neighbours import find_similar_sets
from tallyfit.operators.ranking import number_rows, top_per_group
from tallyfit.operators.relational import filter_nonempty
from tallyfit.plans.inputs import INITIAL_BATCH_ID
from tallyfit.regression import reports
from tallyfit.regression.least_squares import fit_holdout
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.storage import new_folder
from tallyfit.sources.tables import read_table


def _read_artist_tags(
    spark: SparkSession, data_dir: str, *metric_cols: str
) -> DataFrame:
    return tags.holdings(
        read_table(spark, data_dir, "artists"), "mbid", "tags_lastfm", metric_cols
    )


def _country_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    artists_with_country = filter_nonempty(
        read_table(spark, data_dir, "artists"), "country_mb"
    )
    counts = tags.group_tag_counts(
        artists_with_country, "country_mb", "mbid", "tags_lastfm", "scrobbles_lastfm"
    )
    return counts.toDF("country_mb", "tag", "artist_count", "top_mbid", "top_scrobbles")


def artist_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each artist row into one row per tag.

    This is the starting point for ad hoc tag analysis. Rows and tags are not deduplicated.

    Reads: ``artists``.
    Returns: ``mbid``, ``artist_mb``, ``scrobbles_lastfm`` and ``tag``.
    """
    exploded = tags.explode_tags(read_table(spark, data_dir, "artists"), "tags_lastfm")
    return exploded.select("mbid", "artist_mb", "scrobbles_lastfm", "tag")


def untrimmed_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw, untrimmed tag.

    Tags that differ in whitespace or case are counted separately, which exposes inconsistent formatting.

    Reads: ``artists``.
    Returns: per ``tag``, its ``occurrences``, including duplicates.
    """
    return tags.tag_counts(
        read_table(spark, data_dir, "artists"), "tags_lastfm", trim=False
    )


def top_tag_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw, untrimmed tag.

    Most tags follow a semicolon and a space, so the top tag usually has a leading space. ``tag_popularity`` ranks
    the trimmed tags.

    Reads: ``artists``.
    Returns: one row with ``tag_lastfm`` and its occurrence count ``cnt``, or no rows if there are no tags.
    """
    top_tag = tags.top_tags(untrimmed_tag_counts(spark, data_dir))
    return top_tag.select(
        F.col("tag").alias("tag_lastfm"), F.col("occurrences").alias("cnt")
    )


def top_artists_of_top_tags(
    spark: SparkSession, data_dir: str, *, n_tags: int = 10
) -> DataFrame:
    """Find the most-scrobbled artist for each of the most frequent tags.

    This gives a representative artist per top genre. An artist may top several tags; ties go to the lowest ``mbid``.

    Reads: ``artists``.
    Returns: per ``tag``: ``tag_rank``, ``occurrences``, and the artist's ``mbid``, ``artist_mb`` and
        ``scrobbles_lastfm``.
    """
    order_by = [
        F.desc_nulls_last("scrobbles_lastfm"),
        F.asc_nulls_last("mbid"),
        F.asc_nulls_last("artist_mb"),
    ]
    top_artists = tags.top_items_per_tag(
        read_table(spark, data_dir, "artists"), "tags_lastfm", order_by, n_tags
    )
    return top_artists.select(
        "tag", "tag_rank", "occurrences", "mbid", "artist_mb", "scrobbles_lastfm"
    )


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags by frequency, with listener and scrobble totals for each.

    A frequent tag can have a small audience, and vice versa. The listener and scrobble totals count each artist
    once, using its maximum values.

    Reads: ``artists``.
    Returns: per ``tag``: ``tag_rank``, ``occurrences``, ``artist_count``, ``listeners`` and ``scrobbles``.
    """
    totals = (
        _read_artist_tags(spark, data_dir, "listeners_lastfm", "scrobbles_lastfm")
        .groupBy("tag")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("artist_count"),
            F.sum("listeners_lastfm").alias("listeners"),
            F.sum("scrobbles_lastfm").alias("scrobbles"),
        )
    )
    ranked, _ = number_rows(totals, [F.desc("occurrences"), "tag"], "tag_rank", start=1)
    return ranked.select(
        "tag", "tag_rank", "occurrences", "artist_count", "listeners", "scrobbles"
    )


def top_tags_per_country(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """List the top tags per country, each with its most-scrobbled artist.

    Tags are ranked by distinct artist count within the country. Artists without a country are excluded.

    Reads: ``artists``.
    Returns: ``k`` rows per ``country_mb``: ``tag``, ``place``, ``artist_count``, ``top_mbid`` and
        ``top_scrobbles``.
    """
    top_tags = top_per_group(
        _country_tag_counts(spark, data_dir),
        ["country_mb"],
        [F.desc("artist_count"), "tag"],
        k,
    )
    return top_tags.select(
        "country_mb", "tag", "place", "artist_count", "top_mbid", "top_scrobbles"
    )


def distinctive_country_tags(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find each country's most distinctive tags by TF-IDF.

    The most frequent tags vary little between countries. TF-IDF, with countries as documents and tags as terms,
    favours tags that are frequent in one country and appear in few others.

    Reads: ``artists``.
    Returns: ``k`` rows per ``country_mb``: ``tag``, ``place``, ``artist_count`` and ``tf_idf``.
    """
    counts = _country_tag_counts(spark, data_dir).select(
        "country_mb", "tag", "artist_count"
    )
    weights = tfidf.tfidf_from_counts(
        counts.toDF("country_mb", "word", "occurrences"), "country_mb"
    )
    return tfidf.keywords(weights, "country_mb", k).select(
        "country_mb",
        F.col("word").alias("tag"),
        "place",
        F.col("occurrences").alias("artist_count"),
        "tf_idf",
    )


def tag_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often MusicBrainz and Last.fm assign the same tag to an artist.

    Low agreement indicates that the sources use a tag differently. Only artists tagged in both sources are compared,
    and matching is case-insensitive.

    Reads: ``artists``.
    Returns: per lower-cased ``tag``: the artist counts ``in_both``, ``only_mb`` and ``only_lastfm``, and
        ``agreement``, which is ``in_both`` as a fraction of their total.
    """
    agreement = tags.source_agreement(
        read_table(spark, data_dir, "artists"), "mbid", "tags_mb", "tags_lastfm"
    )
    return agreement.withColumnsRenamed(
        {"only_first": "only_mb", "only_second": "only_lastfm"}
    )


def tag_cooccurrence(
    spark: SparkSession, data_dir: str, *, min_artists: int = 3
) -> DataFrame:
    """Find the tag pairs that co-occur on at least ``min_artists`` artists.

    The counts are exact. High Jaccard similarity suggests synonyms, and high lift means that a pair co-occurs more
    often than expected by chance.

    Reads: ``artists``.
    Returns: per pair with ``tag_a < tag_b``: the co-occurrence count ``together``, the ``jaccard`` similarity,
        and the ``lift``.
    """
    pairs = Cooccurrence(
        _read_artist_tags(spark, data_dir), "mbid", min_artists
    ).pairs()
    return pairs.select("tag_a", "tag_b", "together", "jaccard", "lift")


def suggest_missing_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    min_confidence: float = 0.25,
    min_artists: int = 3,
) -> DataFrame:
    """Suggest missing tags for each artist by applying association rules to its existing tags.

    Tag A suggests tag B if at least ``min_artists`` artists have both (support), and the fraction of artists with A
    that also have B is at least ``min_confidence``.

    Reads: ``artists``.
    Returns: up to ``k`` rows per ``mbid``: the ``tag``, its rank ``place``, and the highest ``confidence`` among
        the rules that suggest it.
    """
    suggestions = Cooccurrence(
        _read_artist_tags(spark, data_dir), "mbid", min_artists
    ).suggestions(min_confidence, k)
    return suggestions.select("mbid", "tag", "place", "confidence")


def tag_families(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = 0.25,
    min_artists: int = 3,
) -> DataFrame:
    """Group tags into families, the connected components of the co-occurrence graph.

    Families are a starting point for a genre taxonomy. Two tags share an edge if at least ``min_artists`` artists
    have both, and the Jaccard similarity of their artist sets is at least ``min_jaccard``.

    Reads: ``artists``.
    Returns: per ``tag``: its ``family``, labelled by the member that sorts first, and the ``family_size``.
    """
    return Cooccurrence(
        _read_artist_tags(spark, data_dir), "mbid", min_artists
    ).families(min_jaccard)


def similar_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    min_similarity: float = 0.4,
    min_tags: int = 3,
) -> DataFrame:
    """Recommend artists with similar tags, for every artist with at least ``min_tags`` tags.

    Scores are exact Jaccard similarities of tag sets, but the nearest-neighbour search is approximate: it runs
    until the matches for a sample of artists reach 97% of the similarity of their true nearest neighbours.

    Reads: ``artists``.
    Returns: per ``mbid``: up to ``k`` ``neighbour_mbids`` and their ``similarities``, most similar first.
    """
    neighbours = find_similar_sets(
        _read_artist_tags(spark, data_dir), "mbid", k, min_similarity, min_size=min_tags
    )
    return neighbours.withColumnRenamed("neighbours", "neighbour_mbids")


def approx_tag_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct artist count per tag across all batches, using mergeable sketches.

    Each batch is aggregated once into a HyperLogLog sketch per tag. Estimates use only the sketches and are accurate
    to about 1%. A rerun with the same ``output`` processes only the missing batches, and fails if a previously
    processed batch has changed size.

    Reads: ``artists`` and ``artist_updates``.
    Returns: per ``tag``, its ``estimated_artists``.
    Writes: a ``batch-<n>`` directory of sketches for the initial load and for each update batch.
    """
    sketch_store = BatchFolder(
        spark, output or new_folder(spark, "tag-reach"), "tag string, sketch binary"
    )
    initial_load = read_table(spark, data_dir, "artists").withColumn(
        "batch_no", F.lit(INITIAL_BATCH_ID)
    )
    batches = initial_load.unionByName(
        read_table(spark, data_dir, "artist_updates").select(*initial_load.columns)
    )
    sketch_store.require_unchanged(batches, "batch_no")
    by_batch_and_tag = tags.explode_tags(batches, "tags_lastfm").groupBy(
        "batch_no", "tag"
    )
    sketch_store.write_all(
        by_batch_and_tag.agg(sketches.build_hll_sketch("mbid").alias("sketch")),
        "batch_no",
    )
    return (
        sketch_store.read()
        .groupBy("tag")
        .agg(sketches.estimate_hll_union("sketch").alias("estimated_artists"))
    )


def approx_scrobble_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of artist scrobble counts per tag.

    Scrobble counts are too heavy-tailed for the mean to be informative. Each estimate is an observed value, within
    0.1% of the target rank. Null and negative counts are excluded.

    Reads: ``artists``.
    Returns: per ``tag``: the exact ``artist_count``, and the approximate ``p50``, ``p90`` and ``p99``.
    """
    tagged = _read_artist_tags(spark, data_dir, "scrobbles_lastfm").filter(
        F.col("scrobbles_lastfm") >= 0
    )
    quantiles = sketches.group_quantiles(
        tagged, ["tag"], "scrobbles_lastfm", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return quantiles.withColumnRenamed("row_count", "artist_count")


def scrobbles_from_tags(
    spark: SparkSession, data_dir: str, output: str | None = None, *, n_tags: int = 100
) -> DataFrame:
    """Fit a regression to measure how well tags explain artist popularity.

    A least-squares model predicts ``ln(1 + scrobbles)`` from binary indicators for the ``n_tags`` most common tags
    and from the artist's tag count. The first 20% of artists by ``mbid`` are held out for validation.

    Reads: ``artists``.
    Returns: per ``mbid`` with a non-negative scrobble count: its ``split``, ``label`` and ``prediction``.
    Writes: the tags with their ``coefficients``, and the validation R-squared to ``validation.json``.
    """
    output = output or new_folder(spark, "scrobble-model")
    artists = read_table(spark, data_dir, "artists")
    features, top_tags = tags.build_tag_features(
        artists, "mbid", "tags_lastfm", n_tags, ["scrobbles_lastfm"]
    )
    labelled = features.filter(F.col("scrobbles_lastfm") >= 0).withColumn(
        "label", F.log1p("scrobbles_lastfm")
    )

    fit = fit_holdout(labelled, "mbid", "features", "label", len(top_tags) + 1)
    reports.write_coefficients(
        spark, [*top_tags, "ln(1 + tags)"], fit.coefficients, f"{output}/coefficients"
    )
    reports.report_validation(spark, fit.validation_r2, output)
    return fit.scored.select("mbid", "split", "label", "prediction")
