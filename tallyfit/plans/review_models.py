"""Jobs that predict star ratings from review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.text import words
from tallyfit.functions.vectors import l2_normalize
from tallyfit.operators.matrix import Vocabulary
from tallyfit.operators.sparse import vectorize_term_counts
from tallyfit.operators.splits import TRAIN, VALIDATION, holdout_split
from tallyfit.operators.tfidf import Dictionary, materialize_term_counts
from tallyfit.plans.inputs import VOCABULARY_SIZE, read_corpus
from tallyfit.regression import reports
from tallyfit.regression.evaluation import error_metrics
from tallyfit.regression.least_squares import fit_holdout
from tallyfit.regression.ridge import fit_ridge, predict_sparse
from tallyfit.regression.text_model import TextModel
from tallyfit.sources.storage import checkpoint, new_folder
from tallyfit.sources.tables import read_table, write_table


def _filter_rated(corpus_df: DataFrame) -> DataFrame:
    return corpus_df.filter(F.col("rating").between(1, 5))


def rating_from_tfidf_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Predict star ratings by least squares on the TF-IDF weights of the top ``k`` words by document frequency.

    The model is small enough to inspect each coefficient. It uses reviews rated 1 to 5, holding out the first 20% by
    ID for validation. Predictions are not clipped to the rating range.

    Reads: ``reviews``.
    Returns: per rated ``review_id``: its ``split``, ``rating`` and ``prediction``.
    Writes: the ``vocabulary``, the ``coefficients``, and the validation R-squared to ``validation.json``.
    """
    output = output or new_folder(spark, "rating-model")
    corpus_df = read_corpus(spark, data_dir)
    vocabulary = Vocabulary.fit(corpus_df, words("review"), k)
    features_df = _filter_rated(corpus_df).select(
        "review_id",
        "rating",
        vocabulary.vector(words("review"))["weights"].alias("features"),
    )

    fit_result = fit_holdout(
        features_df, "review_id", "features", "rating", len(vocabulary.words)
    )
    vocabulary.save(spark, f"{output}/vocabulary")
    reports.write_coefficients(
        spark, vocabulary.words, fit_result.coefficients, f"{output}/coefficients"
    )
    reports.report_validation(spark, fit_result.validation_r2, output)
    return fit_result.scored.select("review_id", "split", "rating", "prediction")


def rating_from_full_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    penalty: float = 1.0,
) -> DataFrame:
    """Predict star ratings by ridge regression on sparse vectors over the full vocabulary.

    Rare words are often the most predictive, and the L2 penalty keeps the model from overfitting to them. Vectors are
    L2-normalized. Of the reviews rated 1 to 5, the first 20% by ID are held out for validation.

    Reads: ``reviews``.
    Returns: per rated ``review_id``: its ``split``, ``rating`` and ``prediction``.
    Writes: all ``weights`` (the bias row has a null word), and the validation R-squared to ``validation.json``.
    """
    output = output or new_folder(spark, "ridge-rating-model")
    term_counts_df = materialize_term_counts(
        read_corpus(spark, data_dir), ["review_id", "rating"], words("review")
    )
    dictionary = Dictionary.fit(term_counts_df, F.col("terms.word"), indexed=True)
    vectors_df = vectorize_term_counts(_filter_rated(term_counts_df), dictionary)
    normalized_df = vectors_df.select(
        "review_id", "rating", "indices", l2_normalize("weights").alias("values")
    )
    split_df = holdout_split(checkpoint(normalized_df), "review_id")

    weights_df = fit_ridge(
        split_df.filter(F.col("split") == TRAIN), "review_id", "rating", penalty
    )
    dictionary_df = dictionary.lookup.table.select(
        "word", F.col("word_index").alias("index"), "num_docs"
    )
    model_df = write_table(
        dictionary_df.join(weights_df, "index", "left").fillna(0.0, ["weight"]),
        f"{output}/weights",
    )

    scored_df = checkpoint(
        predict_sparse(
            split_df, ["review_id", "split", "rating"], model_df, uses="num_docs"
        )
    )
    validation_metrics = error_metrics(
        scored_df.filter(F.col("split") == VALIDATION), "rating", "prediction"
    ).first()
    reports.report_validation(spark, validation_metrics.r2, output)
    return scored_df


def feed_rating_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Train and save a rating model on the corpus, then score feed deliveries using only the saved model.

    Features are L2-normalized vectors over the top ``k`` words by document frequency. Training runs 1,000 gradient
    descent steps from zero weights at learning rate 0.1 on all reviews rated 1 to 5. The feed is never used for
    training. Predictions are not clipped to the rating range.

    Reads: ``reviews`` and ``review_feed``.
    Returns: per ``delivery_id``, its ``prediction``, which is null if the corpus has no rated reviews.
    Writes: the vocabulary with its coefficients to ``model``, and the returned rows to ``predictions``.
    """
    output = output or new_folder(spark, "feed-ratings")
    corpus_df = read_corpus(spark, data_dir)
    vocabulary = Vocabulary.fit(corpus_df, words("review"), k)
    TextModel.fit(vocabulary, _filter_rated(corpus_df), "review", "rating").save(
        spark, f"{output}/model"
    )

    deliveries_df = read_table(spark, data_dir, "review_feed").select(
        "delivery_id", "review"
    )
    predictions_df = TextModel.load(spark, f"{output}/model").predict(
        deliveries_df, "delivery_id", "review"
    )
    return write_table(
        predictions_df.dropDuplicates(["delivery_id"]), f"{output}/predictions"
    )
