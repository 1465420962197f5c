"""Build a tokenized training mix from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns,
regardless of their names, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.boilerplate import remove_boilerplate
from tallyfit.llm.jobs import read_corpus, plan_default_mix, load_default_tokenizer
from tallyfit.llm.language import LanguageIdentifier
from tallyfit.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tallyfit.operators.relational import repartition_small_scan
from tallyfit.session import get_session
from tallyfit.sources import storage
from tallyfit.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labels in ``docs`` and drop texts that match no known language.

    Null texts and texts without letters are dropped. A row's own label, null or not, is ignored when classifying it.
    """
    docs = repartition_small_scan(docs, "doc_id")
    return LanguageIdentifier.fit(docs).keep_recognised(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources (null counts as one source) and recompute ``n_chars``.

    No rows are dropped. A text that is entirely boilerplate is left unchanged so the next stage can keep one copy.
    """
    return remove_boilerplate(docs, spare_whole_texts=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts whose five-word shingles overlap by 80% or more, keeping each cluster's lowest ``doc_id``.

    Texts without words are not clustered. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the default mix in order, sampling each row zero to two times. Rows without words are dropped."""
    return plan_default_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text for each row.

    A null or empty text has no tokens.
    """
    encoded_df = load_default_tokenizer(spark).round_trip(docs, ["doc_id", "source"])
    return encoded_df.select(
        "doc_id",
        "source",
        "token_ids",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage is checkpointed as Parquet under ``output`` (by default a new directory in shared storage) and read
    back by the next stage. Rerunning with the same ``output`` resumes after the last completed stage, and fails if
    the ``documents`` files have changed.
    """
    output = output or storage.new_folder(spark, "corpus")
    _check_source_manifest(spark, output, table_path(sf_dir, "documents"))
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not storage.exists(spark, path := f"{output}/{name}"):
            with storage.staged(spark, path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(path)
    return docs


def _check_source_manifest(spark: SparkSession, output: str, source: str) -> None:
    """Record the source fingerprint in ``output`` on the first run, and raise if it differs on a later run."""
    manifest_path = f"{output}/_source"
    fingerprint = storage.table_fingerprint(spark, source)
    if not storage.exists(spark, manifest_path):
        storage.write_small_file(spark, manifest_path, fingerprint)
    elif storage.read_small_file(spark, manifest_path) != fingerprint:
        raise FileExistsError(
            f"{output} holds stages of other documents than those now in {source}."
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of the table documents")
    parser.add_argument("output", help="the folder for the stages' results")
    args = parser.parse_args()
    run(get_session(), args.data_dir, args.output)
