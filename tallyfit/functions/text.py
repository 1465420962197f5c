"""Text normalization and tokenization into words, bigrams and tags."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName, as_column, bind_once

# Characters removed by standard cleaning, removed by strip-first cleaning, and treated as spaces, respectively.
NOT_LETTER_OR_NUMBER = r"[^\p{L} \p{N}\t\r\n]"
NOT_LOWERCASE_ASCII = "[^a-z0-9 ]"
NON_SPACE_WHITESPACE = "\t\r\n"


def lowercase(text: ColumnOrName) -> Column:
    """Convert text to lowercase using Unicode rules."""
    return F.lower(text)


def strip_special(text: ColumnOrName, pattern: str = NOT_LETTER_OR_NUMBER) -> Column:
    """Remove every match of ``pattern`` without inserting a space: ``check-in`` becomes ``checkin``."""
    return F.regexp_replace(text, pattern, "")


def tokenize(text: ColumnOrName, pattern: str = " ") -> Column:
    """Split on every match of ``pattern``, keeping empty tokens."""
    return F.split(text, pattern)


def words(text: ColumnOrName) -> Column:
    """Return the lowercased words of a text in order, keeping only Unicode letters and numbers."""
    cleaned = strip_special(lowercase(text))
    # Splitting on a single literal character is faster than splitting on a character class.
    for char in NON_SPACE_WHITESPACE:
        cleaned = F.replace(cleaned, F.lit(char), F.lit(" "))
    return F.array_remove(tokenize(cleaned), "")


def has_words(text: ColumnOrName) -> Column:
    """Check whether ``words`` would return any tokens, without splitting the text."""
    return as_column(text).rlike(r"[\p{L}\p{N}]").eqNullSafe(True)


def strip_first_words(text: ColumnOrName) -> Column:
    """Clean and tokenize without lowercasing first, so ``Good`` becomes ``ood``. Empty tokens are kept."""
    return tokenize(strip_special(text, NOT_LOWERCASE_ASCII))


def to_bigrams(tokens: ColumnOrName) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""

    def build_bigrams(items: Column) -> Column:
        next_tokens = F.slice(items, 2, F.array_size(items))
        return F.transform(
            next_tokens,
            lambda next_token, i: F.concat_ws(" ", F.get(items, i), next_token),
        )

    return bind_once(tokens, build_bigrams)


def group_token_runs(tokens: ColumnOrName) -> Column:
    """Return one string per distinct token, with one line for each occurrence of that token.

    Sorting and matching repeats groups a row's tokens in compiled code, avoiding a shuffle or a lambda.
    Tokens must not contain line feeds.
    """
    sorted_lines = F.array_join(F.array_append(F.sort_array(tokens), ""), "\n")
    return F.regexp_extract_all(sorted_lines, F.lit(r"([^\n]*+\n)\1*+"), 0)


def parse_token_run(run: ColumnOrName) -> list[Column]:
    """Parse one element of ``group_token_runs`` into ``word`` and ``occurrences`` columns."""
    word = F.substring_index(run, "\n", 1)
    occurrences = F.octet_length(run) / (F.octet_length(word) + 1)
    return [word.alias("word"), occurrences.cast("long").alias("occurrences")]


def hash_bucket(word: ColumnOrName, n_buckets: int) -> Column:
    """Hash a word to a deterministic bucket index from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(word), F.lit(n_buckets)).cast("int")


def split_raw_tags(field: ColumnOrName, sep: str = ";") -> Column:
    """Split a multi-valued field without cleaning the values. ``sep`` is a literal string, not a regex."""
    return tokenize(as_column(field), re.escape(sep))


def parse_tags(field: ColumnOrName, sep: str = ";") -> Column:
    """Split a multi-valued field into space-trimmed, non-empty tags, preserving order and duplicates."""
    return F.array_remove(
        F.transform(split_raw_tags(field, sep), lambda tag: F.trim(tag)), ""
    )
