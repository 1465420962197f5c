"""Reports on artists and their audiences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators.ranking import first_row_per_group, with_ranks
from tallyfit.operators.relational import filter_nonempty, group_summary, rows_with_max
from tallyfit.operators.versions import counter_growth
from tallyfit.regression.evaluation import fit_lines_by_group
from tallyfit.sources.storage import checkpoint_with_metrics
from tallyfit.sources.tables import read_table


def top_scrobbled_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artist with the most scrobbles.

    All rows with the maximum count are returned, including ties and duplicates.

    Reads: ``artists``.
    Returns: ``artist_mb`` and ``scrobbles_lastfm``.
    """
    artists = read_table(spark, data_dir, "artists")
    return rows_with_max(artists, "scrobbles_lastfm").select(
        "artist_mb", "scrobbles_lastfm"
    )


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate artists, listeners and scrobbles per country.

    The export contains duplicate artists, so each is counted once per country, using its maximum counts. Country
    names are not normalized; null and empty values form separate groups.

    Reads: ``artists``.
    Returns: per ``country_mb``: ``row_count``, ``artist_count``, ``listeners``, ``scrobbles`` and
        ``scrobbles_per_listener``.
    """
    artists = read_table(spark, data_dir, "artists")
    summary = group_summary(
        artists, "country_mb", "mbid", ["listeners_lastfm", "scrobbles_lastfm"]
    )
    renamed = summary.toDF(
        "country_mb", "row_count", "artist_count", "listeners", "scrobbles"
    )
    return renamed.withColumn(
        "scrobbles_per_listener", F.try_divide("scrobbles", "listeners")
    )


def namesake_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Last.fm names shared by multiple artists, and the resulting double-counted scrobbles.

    Artists with the same name share one Last.fm page, and each reports that page's counts, which inflates totals.
    Names are lowercased and trimmed before comparison.

    Reads: ``artists``.
    Returns: per shared ``name``: ``artist_count``, how many are ``flagged`` as ambiguous, their maximum count as
        ``page_scrobbles``, and their sum minus that maximum as ``double_counted``.
    """
    normalized = read_table(spark, data_dir, "artists").withColumn(
        "name", F.trim(F.lower("artist_lastfm"))
    )
    artist_stats = (
        filter_nonempty(normalized, "name")
        .groupBy("name", "mbid")
        .agg(
            F.bool_or(F.lower("ambiguous_artist") == "true").alias("flagged"),
            F.max("scrobbles_lastfm").alias("scrobbles"),
        )
    )
    name_stats = artist_stats.groupBy("name").agg(
        F.count("*").alias("artist_count"),
        F.count_if("flagged").alias("flagged"),
        F.max("scrobbles").alias("page_scrobbles"),
        (F.sum("scrobbles") - F.max("scrobbles")).alias("double_counted"),
    )
    return name_stats.filter(F.col("artist_count") > 1)


def artist_popularity_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by scrobbles globally and per country, and compute their cumulative share.

    Each artist is ranked by its row with the most scrobbles; null and negative counts are excluded. Tied artists
    share a rank.

    Reads: ``artists``.
    Returns: per ``mbid``: ``country_mb``, ``scrobbles_lastfm``, ``world_rank``, ``country_rank``, and
        ``cumulative_share``, the share of all scrobbles from artists with at least as many.
    """
    valid_rows = read_table(spark, data_dir, "artists").filter(
        F.col("scrobbles_lastfm") >= 0
    )
    order = [F.desc("scrobbles_lastfm"), F.asc_nulls_last("country_mb")]
    artists, totals = checkpoint_with_metrics(
        first_row_per_group(
            valid_rows.select("mbid", "country_mb", "scrobbles_lastfm"), ["mbid"], order
        ),
        scrobbles=F.sum("scrobbles_lastfm"),
    )
    ranked = with_ranks(
        artists, "scrobbles_lastfm", {"world_rank": [], "country_rank": ["country_mb"]}
    )
    share = F.try_divide("world_rank_cumulative", F.lit(totals["scrobbles"] or 0))
    return ranked.select(
        *artists.columns, "world_rank", "country_rank", share.alias("cumulative_share")
    )


def scrobble_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each artist's scrobble growth across updates, and detect counter decreases.

    A play count should never decrease, so a drop indicates a correction or a bad fetch. Updates are ordered by
    fetch time, not arrival time. Duplicates and null or negative counts are excluded.

    Reads: ``artist_updates``.
    Returns: per ``mbid`` with at least two updates: ``update_count``, the net change from first to last as
        ``gained``, that change ``per_day``, and the number of ``drops``.
    """
    updates = read_table(spark, data_dir, "artist_updates").filter(
        F.col("scrobbles_lastfm") >= 0
    )
    growth = counter_growth(
        updates, "mbid", "fetched_at", "update_id", "scrobbles_lastfm"
    )
    return growth.filter(F.col("readings") > 1).withColumnRenamed(
        "readings", "update_count"
    )


def per_country_scrobble_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log scrobbles on log listeners for each country.

    A slope above 1 means that the country's more popular artists also get more plays per listener. Each artist is
    counted once, using its maximum counts, if both are positive. Fitting requires at least three artists per country.

    Reads: ``artists``.
    Returns: per ``country_mb``: ``artist_count``, ``slope``, ``intercept`` and ``r2``, which are null where
        undefined.
    """
    artists = (
        filter_nonempty(read_table(spark, data_dir, "artists"), "country_mb")
        .groupBy("country_mb", "mbid")
        .agg(
            F.max("listeners_lastfm").alias("listeners"),
            F.max("scrobbles_lastfm").alias("scrobbles"),
        )
        .filter((F.col("listeners") > 0) & (F.col("scrobbles") > 0))
    )
    models = fit_lines_by_group(
        artists, "country_mb", x=F.ln("listeners"), y=F.ln("scrobbles")
    )
    return models.withColumnRenamed("row_count", "artist_count")
