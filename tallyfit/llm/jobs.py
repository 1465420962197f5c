"""Corpus jobs: functions of ``(spark, data_dir)`` that run an operator on a full table and return per-row results."""

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.llm.arrays import split_batch_by_size, get_lengths
from tallyfit.llm.boilerplate import remove_boilerplate
from tallyfit.llm.bpe import Tokenizer
from tallyfit.llm.chat import (
    INSTRUCT,
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
)
from tallyfit.llm.fingerprints import fingerprints
from tallyfit.llm.frames import map_batches, sanitize_text
from tallyfit.llm.language import LanguageIdentifier
from tallyfit.llm.mixing import MixPlan, cyclic_weights, plan_mix
from tallyfit.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tallyfit.llm.quality import QUALITY_METRICS, QualityModel
from tallyfit.llm.repeats import deduplicate_substrings
from tallyfit.llm.scoring import LanguageModel
from tallyfit.operators.lookup import broadcast_if_small
from tallyfit.operators.relational import repartition_small_scan
from tallyfit.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the word-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return plan_mix(
        docs, cyclic_weights(docs, (3, 1, 2)), budget_share=1.5, max_epochs=2
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Format conversations, then parse and hash the output to audit a chat template and its loss mask.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over the newline-terminated roles and texts; ``loss_chars``
    and ``loss_sha256`` of the unescaped text under the loss mask; and ``formatted_chars``.

    Conversations with more than ``TURNS_PER_PART`` turns are formatted and parsed in parallel. Only hashing is
    sequential, so their parts then stream through a single task. All other conversations are shuffled only once.
    """
    digest_schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    part_schema = StructType.fromDDL(
        "conv_id bigint, part array<bigint>, n_turns bigint, spoken string, trained string, formatted_chars bigint"
    )

    def parse_part(part: dict) -> dict:
        formatted = part["formatted"]
        turn_texts = [
            f"{role}\n{text}\n" for role, text in template.read_turns(formatted)
        ]
        loss_texts = [
            template.unescape(formatted[span["start"] : span["end"]])
            for span in part["loss_spans"]
        ]
        row = (
            part["conv_id"],
            part["part"],
            len(turn_texts),
            "".join(turn_texts),
            "".join(loss_texts),
            len(formatted),
        )
        return dict(zip(part_schema.names, row))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(batch, get_lengths(batch["formatted"])):
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_part, chunk.to_pylist())),
                    to_arrow_schema(part_schema),
                )

    def hash_conversations(parts: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conv_parts:
                n_turns += part["n_turns"]
                loss_chars += len(part["trained"])
                formatted_chars += part["formatted_chars"]
                turns_hash.update(part["spoken"].encode())
                loss_hash.update(part["trained"].encode())
            row = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield dict(zip(digest_schema.names, row))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = hash_conversations(
            part.as_py() for batch in batches for part in batch.to_struct_array()
        )
        while chunk := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(digest_schema))

    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        turn_counts.where(F.col("count") > TURNS_PER_PART).select("long_id")
    )
    turns = turns.select("conv_id", "turn", "role", "text")
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_conv_digests = (
        format_conversations(
            turns.join(long_ids, is_long, "left_anti").repartition("conv_id"), template
        )
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(lambda batches: hash_batches(parse_batches(batches)), digest_schema)
    )
    long_conv_digests = (
        format_conversations(turns.join(long_ids, is_long, "left_semi"), template)
        .mapInArrow(parse_batches, part_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(hash_batches, digest_schema)
    )
    return short_conv_digests.unionByName(long_conv_digests)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for instruction tuning, using the assistant's text spans as the loss mask."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document, so pairwise similarity can be estimated without the texts."""
    return fingerprints(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and report what was removed and kept per document."""
    return deduplicate_substrings(read_corpus(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and add each document's total and removed line counts."""
    return remove_boilerplate(
        read_corpus(spark, data_dir).select("doc_id", "source", "text"), counts=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds; the remaining fold is ``held_out``."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    return LanguageModel.fit(docs.where(~F.col("held_out"))).score(
        docs, ["doc_id", "held_out"]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language after training on two of three folds; the remaining fold is ``held_out``."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    return LanguageIdentifier.fit(docs.where(~F.col("held_out"))).predict(
        docs, ["doc_id", "held_out"]
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its token ids (as little-endian uint32) and its decoded text."""
    tokenizer = load_default_tokenizer(spark, tokenizer_dir)

    def compute_digests(texts: pa.Array) -> list:
        encoded = tokenizer.encode_batch(texts)
        n_tokens = get_lengths(encoded)
        ids = np.split(
            encoded.flatten().to_numpy().astype("<u4"), np.cumsum(n_tokens)[:-1]
        )
        decoded = (
            tokenizer.decode_batch(encoded)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return [
            n_tokens,
            *(
                [hashlib.sha256(value).hexdigest() for value in column]
                for column in (ids, decoded)
            ),
        ]

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_batches(
        _read_documents(spark, data_dir),
        sanitize_text("text"),
        compute_digests,
        schema,
        ["doc_id"],
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and flag documents that pass the heuristic rules and a model fitted to the labels."""
    docs = read_corpus(spark, data_dir)
    assessed = QualityModel.fit(docs, read_corpus(spark, data_dir, "labels")).assess(
        repartition_small_scan(docs, "doc_id")
    )
    return assessed.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document, along with its source's size and target."""
    return plan_default_mix(read_corpus(spark, data_dir)).report()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus(spark, data_dir), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
