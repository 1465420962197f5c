"""Streaming jobs that process the stored tables incrementally.

Each job streams its table's files from the checkpoint in ``<output>/progress`` and returns the cumulative result.
Results don't depend on arrival order, micro-batch boundaries or restarts. To resume, add Parquet files to the table and
rerun the job with the same ``output``. If existing files were rewritten, the job starts from scratch in a subfolder.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.text import words
from tallyfit.operators.features import column_ranges
from tallyfit.operators.tfidf import Dictionary, count_docs_per_word
from tallyfit.plans.inputs import CHARGES, DEPLOYED_MODEL, WIDE_WIDTH, read_corpus
from tallyfit.regression.tabular import TabularModel, export_model_csv, import_model_csv
from tallyfit.sources.storage import exists, new_folder, write_once
from tallyfit.sources.tables import SCHEMAS, read_table, table_path
from tallyfit.streaming import artists, models, reviews
from tallyfit.streaming.base import stream_new_files


def _run_table_stream(
    spark: SparkSession, data_dir: str, table: str, output: str, job_factory: Callable
) -> DataFrame:
    return stream_new_files(
        spark, table_path(data_dir, table), SCHEMAS[table], output, job_factory
    )


def _deploy_model(spark: SparkSession, data_dir: str, model_dir: str) -> TabularModel:
    """Load the charges model, saving it with its training ranges on first use so scoring is stable across restarts."""
    if not exists(spark, model_dir):
        ranges = column_ranges(read_table(spark, data_dir, "insurance"), CHARGES.scaled)
        export_model_csv(spark, replace(DEPLOYED_MODEL, ranges=ranges), model_dir)
    return import_model_csv(spark, model_dir, CHARGES.features)


def stream_artist_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each incoming export file to a table exactly once and report load statistics.

    Every line is split on commas into ten string fields, and none is rejected. The report shows which files had
    truncated lines or shifted columns.

    Reads: ``artist_lines``.
    Returns: per ``file_name``: ``rows_loaded``, ``short_rows`` (too few fields) and ``long_rows`` (too many).
    Writes: the table to ``artists``.
    """
    return _run_table_stream(
        spark,
        data_dir,
        "artist_lines",
        output or new_folder(spark, "export-ingest"),
        artists.ExportIngest,
    )


def stream_tag_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain artist counts and scrobble totals per tag as artist records are updated.

    Only each artist's most recently fetched record is used. An update retracts the tags and scrobbles of the record
    it replaces, and late-arriving older records are ignored.

    Reads: ``artist_updates``.
    Returns: per ``tag`` in any current record: ``artist_count`` and ``scrobbles``.
    Writes: the changed records to ``artists``, and the running totals to ``tag_counts``.
    """
    return _run_table_stream(
        spark,
        data_dir,
        "artist_updates",
        output or new_folder(spark, "tag-counts"),
        artists.TagCounts,
    )


def stream_top_scrobbled(
    spark: SparkSession, data_dir: str, output: str | None = None, *, places: int = 10
) -> DataFrame:
    """Maintain a leaderboard of the most-scrobbled artists as their records are updated.

    Only each artist's most recently fetched record is used, even if it lowers the count. Tied artists share a
    rank, and all are included.

    Reads: ``artist_updates``.
    Returns: per ``mbid`` in the top ``places`` ranks: ``artist_mb``, ``scrobbles_lastfm`` and ``place``.
    Writes: the current records to ``artists``, and after each batch the leaderboard to ``charts`` and its
        candidates to ``contenders``.
    """
    job_factory = partial(artists.ScrobbleLeaderboard, places=places)
    return _run_table_stream(
        spark,
        data_dir,
        "artist_updates",
        output or new_folder(spark, "scrobble-chart"),
        job_factory,
    )


def stream_document_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain document frequencies and IDF as reviews are inserted, updated and deleted.

    Only each review's latest delivery is used, so an update retracts the words of the version it replaces.

    Reads: ``review_feed``.
    Returns: per ``word`` in any current review: ``num_docs`` and ``idf``.
    Writes: each version's words to ``term_counts``, and the running totals to ``dictionary``.
    """
    output = output or new_folder(spark, "document-frequencies")
    return _run_table_stream(
        spark, data_dir, "review_feed", output, reviews.DocumentFrequencies
    )


def stream_weekly_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None, *, k: int = 20
) -> DataFrame:
    """Track each week's top ``k`` words by document frequency as reviews arrive.

    Each delivery is counted once, in the week it was posted, however late it arrives. Deliveries with a null
    ``posted_at`` are excluded.

    Reads: ``review_feed``.
    Returns: up to ``k`` rows per ``week_start`` (Monday): ``word``, ``place`` and ``num_docs``.
    Writes: the running totals to ``weekly_counts``.
    """
    job_factory = partial(reviews.WeeklyTopWords, k=k)
    return _run_table_stream(
        spark,
        data_dir,
        "review_feed",
        output or new_folder(spark, "weekly-words"),
        job_factory,
    )


def stream_review_keywords(
    spark: SparkSession, data_dir: str, output: str | None = None, *, k: int = 3
) -> DataFrame:
    """Extract keywords from each incoming review using document frequencies saved from the historical corpus.

    The feed never updates the dictionary, so previously written keywords stay valid. Out-of-vocabulary words are
    ignored.

    Reads: ``reviews`` and ``review_feed``.
    Returns: up to ``k`` rows per ``delivery_id``: ``word``, ``place`` and ``tf_idf``.
    Writes: the corpus ``dictionary`` once, and each batch's rows to ``keywords``.
    """
    output = output or new_folder(spark, "review-keywords")
    doc_freq_df = count_docs_per_word(read_corpus(spark, data_dir), words("review"))
    write_once(spark, doc_freq_df.write.format("parquet"), f"{output}/dictionary")
    dictionary = Dictionary(
        spark.read.schema(doc_freq_df.schema).parquet(f"{output}/dictionary")
    )
    job_factory = partial(reviews.ReviewKeywords, dictionary=dictionary, k=k)
    return _run_table_stream(spark, data_dir, "review_feed", output, job_factory)


def stream_score_applicants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming applicant exactly once with the saved model.

    An applicant with a missing or non-finite feature is rejected, and the full record is retained for manual review.

    Reads: ``applicants``, and ``insurance`` for the model's scaling ranges.
    Returns: per ``applicant_id``: its ``status`` (``scored`` or ``rejected``) and ``prediction``.
    Writes: the ``model`` once, and all applicants to ``predictions``, partitioned by status.
    """
    output = output or new_folder(spark, "applicant-scoring")
    job_factory = partial(
        models.ModelScoring,
        model=_deploy_model(spark, data_dir, f"{output}/model"),
        key="applicant_id",
    )
    return _run_table_stream(spark, data_dir, "applicants", output, job_factory)


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the saved model's weekly error metrics as applicants with known charges arrive.

    A falling R-squared or a drifting mean residual indicates that the model needs retraining. Each applicant is
    counted once, in the week of ``applied_at``, however late the row arrives.

    Reads: ``applicants``, and ``insurance`` for the model's scaling ranges.
    Returns: per ``week_start`` (Monday): ``row_count``, ``mean_residual``, ``rmse`` and ``r2``.
    Writes: the ``model`` once, and a report after each batch to ``weekly_errors``.
    """
    output = output or new_folder(spark, "model-monitor")
    model = _deploy_model(spark, data_dir, f"{output}/model")
    job_factory = partial(
        models.ModelMonitor,
        model=model,
        key="applicant_id",
        time="applied_at",
        label="charges",
    )
    return _run_table_stream(spark, data_dir, "applicants", output, job_factory)


def stream_regression_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refit the wide model after each batch of points, without rereading earlier batches.

    Each refit is equivalent to 1,000 gradient descent steps from zero weights at learning rate 0.1 on all valid
    training points seen so far.

    Reads: ``wide_points``.
    Returns: per ``position``, with the bias last: the latest ``coefficient``, and ``rows_used``.
    Writes: the model after each batch to ``models``.
    """
    job_factory = partial(
        models.RegressionRefit, features="features", label="targets", width=WIDE_WIDTH
    )
    return _run_table_stream(
        spark,
        data_dir,
        "wide_points",
        output or new_folder(spark, "refit"),
        job_factory,
    )
