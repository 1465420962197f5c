"""Test BPE encoding and decoding against the tokenizers package."""

import hashlib
import json
import os
import random
import struct
from itertools import pairwise

import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tallyfit.llm import jobs
from tallyfit.llm.bpe import MergeTable, Tokenizer
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import assert_rows

MERGES = {
    pair: (rank, 3 + rank)
    for rank, pair in enumerate(
        [(0, 0), (0, 1), (3, 3), (1, 2), (4, 2), (3, 0), (2, 6)]
    )
}


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.lists(st.integers(0, 2), max_size=30))
def test_merge_table_matches_naive_bpe(symbols):
    expected = list(symbols)
    while candidates := [
        (MERGES[pair], i) for i, pair in enumerate(pairwise(expected)) if pair in MERGES
    ]:
        (_, merged_id), i = min(candidates)
        expected[i : i + 2] = [merged_id]
    merge_table = MergeTable(
        [(*pair, merged_id) for pair, (_, merged_id) in MERGES.items()], 3 + len(MERGES)
    )
    assert merge_table.apply(symbols) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_case_and_random_texts(spark, name):
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x85  ᠎̸́aAe'sİΣẞ7٣<>|.",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    texts = [row[1] for row in EDGE_CASE_DOCUMENTS] + [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    texts += [
        "".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
            for _ in range(20_000)
        )
    ]
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    tokenizer = Tokenizer(spark, f"file://{tokenizer_path(name)}")

    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    result_df = tokenizer.decode(
        tokenizer.encode(docs_df, docs_df.columns), ["doc_id", "token_ids"]
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert_rows(
        result_df,
        [
            (i, ids, reference.decode(ids, skip_special_tokens=False))
            for i, ids in enumerate(expected_ids)
        ],
    )


@pytest.mark.parametrize("change", ["none", "replacement", "pattern", "added token"])
def test_letter_sequences_are_encoded_with_configured_pipeline(spark, tmp_path, change):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    if change == "replacement":
        reference.normalizer = tokenizers.normalizers.Replace("ph", "f")
    elif change == "pattern":
        case_splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex("[A-Z]?[a-z]+|[A-Z]"), "removed", invert=True
        )
        byte_level = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        reference.pre_tokenizer = tokenizers.pre_tokenizers.Sequence(
            [case_splitter, byte_level]
        )
    elif change == "added token":
        reference.add_special_tokens(["Graph"])
    reference.save(str(tmp_path / "changed.json"))

    texts = ["a photoGraph of  Philip's DOLPHIN, x", " Graph", "I"]
    result_df = Tokenizer(spark, str(tmp_path / "changed.json")).encode(
        documents(spark, list(enumerate(texts)))
    )
    assert_rows(
        result_df,
        [
            (i, reference.encode(text, add_special_tokens=False).ids)
            for i, text in enumerate(texts)
        ],
    )


def test_token_digests_hashes_ids_and_decoded_text(spark, data_dir, rows):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER_FILE))

    def compute_digests(text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    assert_rows(
        jobs.token_digests(spark, data_dir),
        [(row[0], *compute_digests(row[1])) for row in rows],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 64, 10**6, 65])], "doc_id int, token_ids array<int>"
    )
    assert_rows(
        Tokenizer(spark, tokenizer_path("byte_bpe_50k.json")).decode(token_ids_df),
        [(1, ""), (2, "ab")],
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    with open(tokenizer_path("byte_bpe_50k.json")) as file:
        config = json.load(file)
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Tokenizer(spark, str(tmp_path / "dropout.json"))
