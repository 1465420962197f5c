"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

Each text is a bag of lowercased words, weighted by term frequency. For every sample, two gamma variates and
one uniform variate are derived from a word's hash; they select a point below its weight and assign that point
a rank. The word with the minimum rank is sampled. Two texts match on a sample with probability
``sum(min(weights)) / sum(max(weights))``, their generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName
from tallyfit.functions.text import group_token_runs, parse_token_run
from tallyfit.llm.frames import quoted_col, split_words, sanitize_text

NUM_SAMPLES = 64
DIGITS_PER_SAMPLE = 4
# The minimum rank in a text of n words is exponential with rate n. The first pass keeps only ranks below REACH / n.
# About one sample in e^REACH (roughly 3,000) then has no candidate, and falls back to ranking all words.
REACH = 8


def fingerprints(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keep`` columns and a ``fingerprint`` of four hex digits per sample for each row.

    The fingerprint depends only on the text. All texts without words, including nulls, share one fingerprint.
    The ``keep`` columns may contain nulls or duplicates. Every sample is the exact minimum rank over all words.
    Texts are shuffled once, unless already partitioned by a subset of ``keep``. The exploded words and draws
    are never shuffled.
    """
    keep_cols = [name for name in keep if name.lower() != "fingerprint"]
    keys = [f"key_{i}" for i in range(len(keep_cols))]
    texts_df = docs.select(
        *(quoted_col(name).alias(key) for name, key in zip(keep_cols, keys)),
        sanitize_text(text).alias("text"),
    )
    hashed_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    distinct_df = hashed_df.groupBy(*keys, "text_hash").agg(
        F.first("text").alias("text"), F.count("*").alias("rows")
    )
    words_df = _with_columns_once(distinct_df, words=split_words(F.lower("text")))
    rank_threshold = (REACH / F.greatest(F.array_size("words"), F.lit(1))).alias(
        "reach"
    )
    runs_df = words_df.select(
        *distinct_df.columns,
        rank_threshold,
        F.posexplode_outer(group_token_runs("words")),
    )
    terms_df = _with_columns_once(runs_df, **_term_and_weight(F.col("col"), seed))

    # The first draw of each text bypasses the filters, to preserve the text and its row count through the first pass.
    is_first = (F.col("pos").eqNullSafe(0) | F.isnull("pos")) & (F.col("sample") == 0)
    passthrough_cols = [
        F.when(is_first, F.col(name)).alias(name) for name in ("text", "rows")
    ]
    lower_bound, rank = _rank(F.col("term"), F.col("weight"), F.col("sample"))
    draws_df = terms_df.withColumn(
        "sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1)))
    )
    ranked_df = _with_columns_once(
        draws_df.filter((lower_bound < F.col("reach")) | is_first), rank=rank
    )
    is_candidate = F.col("rank") < F.col("reach")
    min_rank_cols = [f"winner_{sample}" for sample in range(samples)]
    sampled_df = (
        ranked_df.filter(is_candidate | is_first)
        .select(
            *keys,
            "text_hash",
            *passthrough_cols,
            "sample",
            F.when(is_candidate, F.col("rank")).alias("rank"),
        )
        .groupBy(*keys, "text_hash", "text", "rows")
        .agg(
            *(
                F.min(F.when(F.col("sample") == i, F.col("rank"))).alias(name)
                for i, name in enumerate(min_rank_cols)
            )
        )
        .groupBy(*keys, "text_hash")
        .agg(
            F.max("text").alias("text"),
            F.max("rows").alias("rows"),
            F.array(*map(F.min, min_rank_cols)).alias("winners"),
        )
    )
    min_ranks = F.transform(
        "winners",
        lambda min_rank, i: F.coalesce(
            min_rank, _min_sample_rank(F.col("text"), i, seed)
        ),
    )
    row_fingerprints = F.array_repeat(
        F.array_join(F.transform(min_ranks, _rank_to_digits), ""),
        F.col("rows").cast("int"),
    )
    return sampled_df.select(*keys, F.explode_outer(row_fingerprints)).toDF(
        *keep_cols, "fingerprint"
    )


def fingerprint_similarity(
    left: ColumnOrName, right: ColumnOrName, samples: int = NUM_SAMPLES
) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples on which two fingerprints match."""

    def split_samples(fingerprint: ColumnOrName) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit("." * DIGITS_PER_SAMPLE), 0)

    return (
        F.array_size(
            F.array_remove(
                F.zip_with(
                    split_samples(left), split_samples(right), lambda a, b: a == b
                ),
                False,
            )
        )
        / samples
    )


def _with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, so that Spark cannot defer their evaluation into a downstream loop."""
    return df.select(
        "*",
        F.inline_outer(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _term_and_weight(run: Column, seed: int) -> dict[str, Column]:
    """Return the word hash and count for one element of ``group_token_runs``."""
    word, count = parse_token_run(run)
    return {"term": F.xxhash64(F.lit(seed), word), "weight": count.cast("double")}


def _min_sample_rank(text: Column, sample: Column, seed: int) -> Column:
    """Return one sample's minimum rank over all words of a text, or null if the text has no words."""
    terms = F.transform(
        group_token_runs(split_words(F.lower(text))),
        lambda run: F.struct(
            *(
                column.alias(name)
                for name, column in _term_and_weight(run, seed).items()
            )
        ),
    )
    return F.array_min(
        F.transform(terms, lambda x: _rank(x["term"], x["weight"], sample)[1])
    )


def _rank(term: Column, weight: Column, sample: Column) -> tuple[Column, Column]:
    """Return a logarithm-free lower bound and the word's rank. The rank also identifies the word and its point.

    Four uniform variates give ``r = -ln(u1 u2)`` and ``c = -ln(u3 u4)``, both Gamma(2, 1), and ``beta = -ln(u2) / r``,
    which is uniform and independent of ``r``. The word's point is ``t = floor(ln(weight) / r + beta)``, and its rank
    ``c / exp(r (t - beta + 1))`` simplifies to ``c u1 (u1 u2)^t``.
    """
    hash_bits = F.xxhash64(term.bitwiseXOR(sample))
    u1, u2, u3, u4 = (
        (F.shiftright(hash_bits, shift).bitwiseAND(2**width - 1) + 0.5) * 2.0**-width
        for shift, width in ((0, 28), (28, 14), (42, 11), (53, 11))
    )
    c = -F.log(u3 * u4)
    t = F.floor(F.log(u2 / weight) / F.log(u1 * u2))
    t_is_zero = u1 * weight < 1
    lower_bound = (
        2 * (1 - F.sqrt(u3 * u4)) * u1 * F.when(t_is_zero, 1).otherwise(u2 / weight)
    )
    return lower_bound, (
        c * u1 * F.when(t_is_zero, 1).otherwise(F.pow(u1 * u2, t))
    ).cast("float")


def _rank_to_digits(rank: Column, sample: Column) -> Column:
    """Hash a sample's minimum rank to hex digits. The rank is null only for a text without words."""
    rank_hash = F.when(rank.isNull(), F.xxhash64(sample)).otherwise(F.xxhash64(rank))
    return F.lpad(
        F.lower(F.hex(F.pmod(rank_hash, F.lit(16**DIGITS_PER_SAMPLE)))),
        DIGITS_PER_SAMPLE,
        "0",
    )
