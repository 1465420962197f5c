"""Quality filtering with count-based heuristics and a calibrated logistic regression on hashed word/character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.llm.arrays import (
    BATCH_BYTES,
    Words,
    split_batch_by_size,
    get_string_buffers,
    combine_hashes,
    get_lengths,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from tallyfit.llm.frames import map_batches, quoted_col, sanitize_text
from tallyfit.operators.batchwise import get_parent_indices

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 4)
# Each n-gram size is hashed into its own block of 2^16 features.
BLOCK_BITS = 16
NUM_FEATURES = (len(WORD_NGRAM_SIZES) + len(CHAR_NGRAM_SIZES)) << BLOCK_BITS
# 2^32 divided by the golden ratio, the standard multiplier for hashing into the high bits.
FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
FEATURE_BATCH_BYTES = BATCH_BYTES // 4
EPOCHS = 8
LEARNING_RATE = 0.5
# The sample is split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated linear classifier where ``features @ weights + bias`` is the log-odds that a text is high quality."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        sample_rows: int = 4096,
        sample_bytes: int = 8 * 2**20,
    ) -> "QualityModel":
        """Train on a sample of whole documents that ``labels`` marks as 1 (high quality) or 0 (low quality).

        The sample is selected by key hash and limited to ``sample_rows`` keys and ``sample_bytes`` of text.
        Documents over 1/16 of that byte limit are skipped. Other label values and null keys are ignored, and
        labels are averaged per key. With no labelled documents, the model predicts 0.5 for every text.
        """
        sampled_labels = (
            labels.select(
                quoted_col(key).alias("key"),
                quoted_col(label).cast("double").alias("label"),
            )
            .filter(F.col("key").isNotNull() & F.col("label").isin(0, 1))
            .groupBy("key")
            .agg(F.avg("label").alias("label"))
            .orderBy(F.xxhash64("key"), "key")
            .limit(sample_rows)
        )
        text_bytes = F.octet_length("text") + 1
        cumulative_window = Window.orderBy(
            F.xxhash64("key"), "key", "text"
        ).rowsBetween(Window.unboundedPreceding, 0)
        sample = (
            docs.select(quoted_col(key).alias("key"), sanitize_text(text).alias("text"))
            .join(F.broadcast(sampled_labels), "key")
            .filter(text_bytes <= sample_bytes // 16)
            .groupBy("key", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("bytes_so_far", F.sum(text_bytes).over(cumulative_window))
            .filter(F.col("bytes_so_far") <= sample_bytes)
            .select(
                "text",
                "label",
                (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0).alias(
                    "set_aside"
                ),
            )
        )
        fitted = sample.mapInArrow(_fit, "weights binary, bias double").first()
        if fitted is None:
            return cls(np.zeros(NUM_FEATURES, np.float32), 0.0)
        return cls(np.frombuffer(fitted.weights, np.float32), fitted.bias)

    def assess(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text: str = "text",
        thresholds: QualityThresholds = QualityThresholds(),
    ) -> DataFrame:
        """Return each row's ``keep`` columns and the quality columns below. Null or empty text has no words and fails.

        - ``n_words`` and ``word_chars``: number of words and their total length in code points.
        - ``n_symbols``: number of characters from ``#*$%&|<>``.
        - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
        - ``probability``: predicted probability that the text is high quality.
        - ``base_failed``: true if the text has too few words or too many repeated words.
        - ``kept``: true if the text passes the heuristics and meets the probability threshold.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            words = Words.of(texts)
            margins = (
                segment_sums(weights.value[f] * v, offsets)
                for f, v, offsets in _feature_blocks(texts, words)
            )
            return [*_compute_metrics(texts, words), _sigmoid(sum(margins) + bias)]

        schema = ", ".join(
            [*(f"{name} bigint" for name in QUALITY_METRICS), "probability double"]
        )
        metrics = map_batches(
            docs, sanitize_text(text), score_batch, schema, keep, FEATURE_BATCH_BYTES
        )
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > thresholds.max_repeat_percent * F.col("n_words")
        fails_heuristics = (F.col("n_words") < thresholds.min_words) | is_repetitive
        passes_filter = ~fails_heuristics & (
            F.col("probability") >= thresholds.min_probability
        )
        return metrics.withColumns(
            {"base_failed": fails_heuristics, "kept": passes_filter}
        )


def _compute_metrics(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute the ``QUALITY_METRICS`` for each text."""
    data, offsets = get_string_buffers(texts)
    word_chars = segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
    )
    n_symbols = segment_sums(np.isin(np.arange(256), list(SYMBOLS)).take(data), offsets)

    lines = pc.split_pattern(texts, "\n")
    has_word = get_lengths(pc.ascii_trim_whitespace(lines.flatten())) > 0
    line_keys = np.sort(
        (
            get_parent_indices(lines) << 32
            | lines.flatten().dictionary_encode().indices.to_numpy()
        )[has_word]
    )
    n_dup_lines = np.bincount(
        line_keys[~run_start_mask(line_keys)] >> 32, minlength=len(texts)
    )

    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    window_hashes = combine_hashes(
        words.window_hashes(REPEAT_WINDOW), words.rows.view(np.uint64)
    )[starts]
    codes = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[np.bincount(codes)[codes] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return [
        np.diff(words.offsets),
        word_chars,
        n_symbols,
        n_dup_lines,
        segment_sums(is_repeated, words.offsets),
    ]


def _feature_blocks(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield one sparse CSR matrix per n-gram size, as (feature indices, values, row offsets).

    Each value is the square root of the n-gram's relative frequency, so rows have unit L2 norm regardless of text length.
    """
    code_points = np.frombuffer(
        get_string_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    sequences = [
        (
            words.vocabulary_hashes().astype(np.uint32)[words.codes],
            words.offsets,
            WORD_NGRAM_SIZES,
        ),
        (
            code_points,
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
            CHAR_NGRAM_SIZES,
        ),
    ]
    row_prefixes = (
        np.arange(len(texts) + 1, dtype=np.uint32 if len(texts) < 2**15 else np.uint64)
        << BLOCK_BITS
    )
    feature_offset = 0
    for tokens, token_offsets, ngram_sizes in sequences:
        rows = np.repeat(row_prefixes[:-1], np.diff(token_offsets))
        for ngram_size in ngram_sizes:
            count = max(len(tokens) - ngram_size + 1, 0)
            hashes = np.zeros(count, np.uint32)
            for i in range(ngram_size):
                hashes = (hashes + tokens[i : i + count]) * FIBONACCI_HASH_MULTIPLIER
            keys = np.sort(
                (rows[:count] | hashes >> (32 - BLOCK_BITS))[
                    rows[:count] == rows[ngram_size - 1 :]
                ]
            )
            run_starts = np.flatnonzero(run_start_mask(keys))
            offsets = keys[run_starts].searchsorted(row_prefixes)
            totals = np.diff(keys.searchsorted(row_prefixes))
            frequencies = np.diff(run_starts, append=len(keys)) / np.repeat(
                totals, np.diff(offsets)
            )
            features = (keys[run_starts] % 2**BLOCK_BITS).astype(
                np.int32
            ) + feature_offset
            yield features, np.sqrt(frequencies, dtype=np.float32), offsets
            feature_offset += 2**BLOCK_BITS


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Minimize log loss with stochastic gradient descent, then calibrate on the holdout set."""
    train_set, holdout_set = [], []
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, get_lengths(batch["text"]), FEATURE_BATCH_BYTES
        ):
            blocks = _feature_blocks(chunk["text"], Words.of(chunk["text"]))
            by_text = zip(
                *(
                    [(f[a:b], v[a:b]) for a, b in pairwise(offsets)]
                    for f, v, offsets in blocks
                )
            )
            for text_blocks, label, is_holdout in zip(
                by_text, chunk["label"].to_pylist(), chunk["set_aside"].to_pylist()
            ):
                (holdout_set if is_holdout else train_set).append(
                    (*map(np.concatenate, zip(*text_blocks)), label)
                )

    weights = np.zeros(NUM_FEATURES, np.float32)
    for step, (features, values, label) in enumerate(train_set * EPOCHS):
        learning_rate = LEARNING_RATE * (1 - step / (len(train_set) * EPOCHS))
        weights[features] += (
            learning_rate * (label - _sigmoid(weights[features] @ values)) * values
        )

    margins = np.array(
        [weights[features] @ values for features, values, _ in holdout_set], float
    )
    slope, bias = calibrate(
        margins, np.array([label for *_, label in holdout_set], float)
    )
    yield pa.record_batch(
        {"weights": [(weights * np.float32(slope)).tobytes()], "bias": [bias]}
    )


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and bias that map held-out margins to log-odds.

    A weak prior centred on slope 1 and bias 0 keeps both finite when the labels are few or perfectly separable.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian of the log loss so that no step can overshoot.
    inverse_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior.copy()
    for _ in range(5000):
        params += inverse_hessian_bound @ (
            design.T @ (labels - _sigmoid(design @ params)) - (params - prior)
        )
    return float(params[0]), float(params[1])
