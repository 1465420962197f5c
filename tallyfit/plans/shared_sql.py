"""DuckDB SQL fragments shared by the ``_sql`` modules."""

MEASURES = ("age", "sex", "bmi", "children", "smoker", "charges")

ARTIST_COLUMNS = (
    "mbid, artist_mb, artist_lastfm, country_mb, country_lastfm, "
    "tags_mb, tags_lastfm, listeners_lastfm, scrobbles_lastfm, ambiguous_artist"
)

CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

DEPLOYED_PREDICTION = (
    "11500 * age - 280 * sex + 11900 * bmi + 540 * children + 24000 * smoker - 2000"
)

VALID_INSURANCE = f"SELECT * FROM insurance WHERE {' AND '.join(f'isfinite({name})' for name in MEASURES)}"

REVIEW_DOCUMENTS = (
    "SELECT * FROM reviews WHERE review IS NOT NULL OR rating IS NOT NULL"
)


def words(text: str) -> str:
    """Build an expression that tokenizes ``text`` into a list of normalized words."""
    cleaned = rf"regexp_replace(lower({text}), '[^\p{{L}}\p{{N}} \t\r\n]', '', 'g')"
    return rf"regexp_extract_all({cleaned}, '[^ \t\r\n]+')"


def tags(field: str) -> str:
    """Build an expression that splits ``field`` on semicolons into trimmed, non-empty tags."""
    return f"[trim(t, ' ') FOR t IN string_split({field}, ';') IF trim(t, ' ') <> '']"


def tfidf_ctes(
    documents_query: str = REVIEW_DOCUMENTS,
    key: str = "review_id",
    tokens: str = words("review"),
) -> str:
    """Build the TF-IDF CTEs ``docs``, ``counts``, ``dictionary``, ``vocabulary`` and ``weights``."""
    return f"""
    docs AS ({documents_query}),
    counts AS (
        SELECT {key}, word, count(*) AS occurrences,
               CAST(sum(count(*)) OVER (PARTITION BY {key}) AS BIGINT) AS total_words,
               count(*) OVER (PARTITION BY {key}) AS distinct_words
        FROM (SELECT {key}, unnest({tokens}) AS word FROM docs)
        GROUP BY {key}, word
    ),
    dictionary AS (
        SELECT word, count(*) AS num_docs, ln((SELECT count(*) FROM docs) / count(*)) AS idf,
               row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank
        FROM counts GROUP BY word
    ),
    vocabulary AS (SELECT * FROM dictionary WHERE word_rank <= 100),
    weights AS (SELECT *, occurrences / total_words * idf AS tf_idf FROM counts JOIN dictionary USING (word))
    """


def place(partition_by: str, order_by: str) -> str:
    """Build an expression for the 1-based row number within each partition, aliased as ``place``."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS place"


def lines_without_header(table: str) -> str:
    """Build a query that drops each file's header line from ``table``."""
    return f"SELECT * FROM {table} QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)"


def csv_records(table: str, width: int) -> str:
    """Build a query that parses non-header CSV lines into unquoted ``fields`` (null unless there are ``width``)."""
    unquoted = """CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return f"""
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{CSV_FIELD},){{{width}}}')
                   THEN [nullif({unquoted}, '') FOR f IN regexp_extract_all(line || ',', '{CSV_FIELD},', 1)]
              END AS fields
    FROM ({lines_without_header(table)})
    """


def is_decimal(field: str) -> str:
    """Build a predicate that checks whether ``field`` is a finite decimal number."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"coalesce(regexp_full_match({field}, '{pattern}') AND isfinite(TRY_CAST({field} AS DOUBLE)), false)"


def scale(value: str, low: str, high: str) -> str:
    """Build a min-max scaling expression that evaluates to 0 for an empty range."""
    return (
        f"CASE WHEN {high} > {low} THEN ({value} - {low}) / ({high} - {low}) ELSE 0 END"
    )


def scaled(relation: str, reference_table: str) -> str:
    """Build a query that min-max scales age and bmi in ``relation`` using the finite values in ``reference_table``."""

    def scale_column(name: str) -> str:
        low, high = (
            f"(SELECT {agg}({name}) FROM {reference_table} WHERE isfinite({name}))"
            for agg in ("min", "max")
        )
        return f"CASE WHEN isfinite({name}) THEN {scale(name, low, high)} END AS {name}"

    return f"SELECT * REPLACE ({scale_column('age')}, {scale_column('bmi')}) FROM {relation}"


def held_out(relation: str, key: str) -> str:
    """Build a query that adds a 0-based ``position`` by ``key`` and a ``validates`` holdout flag for the first 20%."""
    return f"""
    SELECT *, row_number() OVER (ORDER BY {key}) - 1 AS position,
           row_number() OVER (ORDER BY {key}) <= count(*) OVER () // 5 AS validates
    FROM {relation}
    """


def r2(label: str, prediction: str) -> str:
    """Build an R-squared aggregate expression, using the mean label of the aggregated rows as the baseline."""
    return f"CASE WHEN max({label}) > min({label}) THEN 1 - avg(({label} - ({prediction})) ** 2) / var_pop({label}) END"


def file_halves(table: str) -> str:
    """Build a query that assigns each ``file_name`` a ``half``: 1 for the first half by name (rounded down), else 2."""
    return f"""
        SELECT file_name, if(2 * row_number() OVER (ORDER BY file_name) <= count(*) OVER (), 1, 2) AS half
        FROM (SELECT DISTINCT file_name FROM {table})
    """
