"""Remove boilerplate lines that occur on many distinct sites.

Distinct sites per line are estimated with a HyperLogLog sketch, which merges in any order and has a fixed size
regardless of cardinality. Exact counts are computed only when the estimate is too close to the threshold to trust.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.frames import lookup, quoted_col, row_join_key, stored

WHITESPACE_CHARS = " \t\x0b\x0c\r"
# Estimates more than this many standard errors from the threshold skip the exact count.
MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    spare_whole_texts: bool = False,
    counts: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines from ``text`` that occur on at least ``min_sites`` distinct sites, keeping every row.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are kept, and repetition
    within one site does not count toward the threshold. Null counts as one site, null text stays null, and keys
    may be null or duplicated.

    A text made up entirely of such lines is a mirrored page rather than a page with boilerplate;
    ``spare_whole_texts`` leaves it unchanged for document deduplication, which keeps one copy.
    ``counts`` adds ``n_lines`` (the number of non-blank input lines) and ``n_removed``.
    """
    trimmed_line = F.btrim(F.col("line"), F.lit(WHITESPACE_CHARS))
    lines = stored(
        docs.select(
            row_join_key(key, text).alias("row"),
            F.xxhash64(quoted_col(site)).alias("site"),
            _split_lines(quoted_col(text)),
        )
        .select("row", "site", F.posexplode_outer("lines").alias("place", "line"))
        .filter(trimmed_line != "")
        .withColumn("line", F.xxhash64(trimmed_line)),
        "lines",
    )
    boilerplate_lookup = lookup(
        find_cross_site_lines(lines, min_sites, sketch_bits), "line", "occurrences"
    )
    removals = (
        boilerplate_lookup.attach(lines)
        .groupBy("row")
        .agg(F.collect_set("place").alias("places"))
    )

    keyed_docs = docs.select(
        F.struct("*").alias("doc"), row_join_key(key, text).alias("row")
    )
    joined = keyed_docs.join(removals.hint("merge"), "row", "left").select(
        "doc", "places", _split_lines(F.col("doc")[text])
    )
    n_lines = F.coalesce(
        F.array_size(
            F.filter("lines", lambda x: F.btrim(x, F.lit(WHITESPACE_CHARS)) != "")
        ),
        F.lit(0),
    )
    n_removed = F.coalesce(F.array_size("places"), F.lit(0))
    if spare_whole_texts:
        n_removed = F.when(n_removed < n_lines, n_removed).otherwise(0)
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "places"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda pos: F.get("lines", pos)), "\n"
    )

    updated_cols = {
        text: F.when(n_removed > 0, cleaned_text).otherwise(F.col("doc")[text])
    }
    if counts:
        updated_cols |= {
            "n_lines": n_lines.cast("long"),
            "n_removed": n_removed.cast("long"),
        }
    doc = F.col("doc")
    for name, value in updated_cols.items():
        doc = doc.withField(f"`{name}`", value)
    return joined.select(doc.alias("doc")).select("doc.*")


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return ``line`` and ``occurrences`` for each line with at least ``min_sites`` distinct values of ``site``.

    Sketches have ``2 ** sketch_bits`` registers. Both the approximate and exact counts use partial aggregation, and
    the exact count shuffles by line and site, so a line that appears in every document does not become a hot key.
    """
    margin = MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = lines.groupBy("line").agg(
        approx_site_count.alias("sites"), F.count("*").alias("occurrences")
    )
    candidates = stored(
        estimates.filter(F.col("sites") >= min_sites * (1 - margin)), "line-spread"
    )
    above_margin = F.col("sites") > min_sites * (1 + margin)

    borderline = lookup(candidates.filter(~above_margin), "line", "occurrences").attach(
        lines
    )
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("sites"), F.count("*").alias("occurrences")
    )
    return (
        candidates.filter(above_margin)
        .unionByName(exact_counts.filter(F.col("sites") >= min_sites))
        .drop("sites")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n").alias("lines")
