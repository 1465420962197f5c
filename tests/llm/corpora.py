"""Small test corpora. All text in this module is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni ma mo ra ro sa so".split(),
    "bb": "sch ung ein ach ber lich keit pf tz ü ö ge ver".split(),
    "cc": "eau oi ment tion elle é è que aux ou ier vi".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc row key value size count line lines place places site score kept weight target identity serial position "
    "node group word words fingerprint token_ids n_lines n_words probability _0 key_0 _slice a.b"
).split()


def generate_text(seed, n_words=80, lang="aa"):
    """Generate reproducible text from random syllables of the given language."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text, *places, mark="x"):
    """Replace the word at each index in `places` with `mark` followed by that index."""
    return " ".join(
        f"{mark}{i}" if i in places else word for i, word in enumerate(text.split(" "))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def to_documents_table(rows):
    """Convert (doc_id, text[, lang[, source]]) rows to an Arrow table of documents."""
    padded_rows = [
        (*row, "aa", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENT_SCHEMA.names, (*row, len(row[1] or ""))))
            for row in padded_rows
        ],
        DOCUMENT_SCHEMA,
    )


def documents(spark, rows, partitions=3):
    return spark.createDataFrame(to_documents_table(rows)).repartition(partitions)


def write_documents(data_dir, rows):
    pq.write_table(to_documents_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_documents(data_dir):
    """Read the documents table as (doc_id, text, lang, source) tuples."""
    return [
        tuple(row.values())[:4]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \t\n\r\x0b\x0c ", "aa", ""),
    (4, "Word", "aa", "web"),
    (5, "word", None, None),
    (6, "12 + 34 = 46", "bb", "news"),
    (7, "İSTANBUL ΟΔΟΣ é no break \U0001f600 \x00 \x1c \x85 日本語", "cc", "Üb"),
    (8, generate_text("twice"), "aa", "web"),
    (8, generate_text("twice"), "aa", "web"),
    (9, generate_text("one id"), "aa", "web"),
    (9, generate_text("same id", lang="bb"), "bb", "news"),
    (None, generate_text("no id", lang="cc"), "cc", "news"),
    (None, generate_text("twice"), "aa", None),
    (-(2**63), generate_text("one id"), "aa", "web"),
    (2**63 - 1, generate_text("same id", lang="bb"), "bb", "web"),
    (10, generate_text("long", 40_000), "aa", "books"),
    (11, "z" * 5_000, None, "books"),
    (12, "ab " * 2_000 + "z" * 70, None, "books"),
]
