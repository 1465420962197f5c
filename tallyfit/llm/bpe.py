"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Merges are applied in this module, using a priority queue over a linked list. Normalization and pre-tokenization
are delegated to the ``tokenizers`` package, because the token IDs depend on its Unicode tables. Runs of ASCII
letters do not need those tables and take a fast path when the tokenizer is known not to split them.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from string import ascii_letters
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.arrays import BATCH_BYTES, get_string_buffers, to_binary
from tallyfit.llm.frames import map_batches, quoted_col, sanitize_text
from tallyfit.operators.batchwise import get_parent_indices, to_lists
from tallyfit.sources.storage import read_small_file

# Each task caches token IDs for up to this many short strings, and clears the cache when it is full.
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_LENGTH = 64
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Bytes that byte-level vocabularies map to their own code point. The rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Pipeline steps and regex patterns that never split a run of ASCII letters and transform each letter independently.
CHARACTER_LEVEL_STEPS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "ByteLevel")
SPACE_PATTERN = r"\s+"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
REMOVED_SYMBOL = -1


class MergeTable:
    """BPE merge rules, given as (left, right, result) symbols. Earlier rules have lower ranks."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], vocab_size: int):
        """Index the 1-based merge ranks by left, then right symbol. Symbols must be less than ``vocab_size``."""
        self.ranks: list[dict[int, int]] = [{} for _ in range(vocab_size + 1)]
        self.results = [REMOVED_SYMBOL]
        for left, right, result in merges:
            self.ranks[left][right] = len(self.results)
            self.results.append(result)

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Apply merges until none remain, lowest rank first and leftmost first on ties.

        Symbols form a doubly linked list. Each heap entry packs a rank and a position into one integer.
        Stale entries, whose pair has changed since they were pushed, are skipped.
        """
        ranks = self.ranks
        results = self.results
        size = len(symbols)
        heap = [
            rank * size + left
            for left, (a, b) in enumerate(pairwise(symbols))
            if (rank := ranks[a].get(b))
        ]
        heapify(heap)
        # A single sentinel node, which never merges, serves as both the head and the tail of the list.
        symbols = [*symbols, REMOVED_SYMBOL]
        prev_index = [*range(-1, size)]
        next_index = [*range(1, size + 2)]
        while heap:
            entry = heappop(heap)
            rank, left = entry // size, entry % size
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            symbols[left] = merged = results[rank]
            symbols[right] = REMOVED_SYMBOL
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            if rank := ranks[symbols[prev_index[left]]].get(merged):
                heappush(heap, rank * size + prev_index[left])
            if rank := ranks[merged].get(symbols[successor]):
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != REMOVED_SYMBOL]


class Tokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. Its definition is broadcast and parsed in tasks."""

    def __init__(self, spark: SparkSession, path: str):
        """Load the tokenizer from a local path or storage URI. Raises ``ValueError`` for unsupported options."""
        definition = (
            read_small_file(spark, path)
            if "://" in path
            else Path(path).read_text(encoding="utf-8")
        )
        _validate_definition(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Tokenize each row, returning the ``keep`` columns and ``token_ids``. Null text yields an empty array.

        No special tokens are added, and there is no truncation or padding. A special token that appears
        literally in the text is encoded as its own ID.
        """
        schema = "token_ids array<int>"
        return map_batches(
            docs,
            sanitize_text(text),
            lambda texts: [self.encode_batch(texts)],
            schema,
            keep,
        )

    def decode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        token_ids: str = "token_ids",
    ) -> DataFrame:
        """Decode each row, returning the ``keep`` columns and ``decoded``. Nulls and unknown IDs are ignored.

        If the tokenizer defines no decoder, the vocabulary strings are joined with spaces.
        """
        ids = F.coalesce(quoted_col(token_ids), F.array()).cast("array<int>")
        schema = "decoded string"
        return map_batches(
            docs,
            ids,
            lambda id_lists: [self.decode_batch(id_lists)],
            schema,
            keep,
            BATCH_BYTES // 4,
        )

    def round_trip(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Return the columns of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            return [id_lists := self.encode_batch(texts), self.decode_batch(id_lists)]

        return map_batches(
            docs,
            sanitize_text(text),
            encode_and_decode,
            "token_ids array<int>, decoded string",
            keep,
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts inside a task. Each distinct chunk in the batch is encoded only once."""
        data, offsets = get_string_buffers(texts)
        boundaries = _chunk_offsets(data, offsets)
        chunks = to_binary(data, boundaries).dictionary_encode()
        packed = pa.array(
            map(self._chunk_ids.__getitem__, chunks.dictionary.to_numpy(False)),
            pa.binary(),
        )
        ids, id_offsets = get_string_buffers(packed.take(chunks.indices))
        return pa.ListArray.from_arrays(
            (id_offsets[boundaries.searchsorted(offsets)] // 4).astype(np.int32),
            ids.view("<i4"),
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token ID lists inside a task."""
        token_bytes = self._codec.spellings
        separator = self._codec.gap
        ids = id_lists.flatten().fill_null(REMOVED_SYMBOL).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(token_bytes))
        joined = pc.binary_join(
            to_lists(
                token_bytes.take(ids[in_vocab]),
                get_parent_indices(id_lists)[in_vocab],
                len(id_lists),
            ),
            separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_numpy(False)],
            pa.string(),
        )

    @cached_property
    def _codec(self) -> "_Codec":
        return _Codec(json.loads(self._definition.value))

    @cached_property
    def _chunk_ids(self) -> "_Memo":
        """Token ID cache. The caches and codec form no reference cycle, so they are freed as soon as the task ends."""
        return _Memo(partial(self._codec.encode_chunk, _Memo(self._codec.encode_word)))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}


class _Memo(dict):
    """Bounded memoization cache for a function that takes a single string."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        result = self.function(key)
        if len(key) <= MAX_CACHED_LENGTH:
            self[key] = result
        return result


class _Codec:
    """Parsed tokenizer definition that encodes text to token IDs packed as 32-bit integers."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.ids = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = (
            (self.ids[left], self.ids[right], self.ids[left + right])
            for left, right in pairs
        )
        self.merges = MergeTable(merges, max(self.ids.values()) + 1)

        self.special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        splitter_definition = {
            **definition,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        splitter = tokenizers.Tokenizer.from_str(json.dumps(splitter_definition))
        self.normalize = (
            splitter.normalizer.normalize_str
            if splitter.normalizer is not None
            else str
        )
        self.split = splitter.pre_tokenizer.pre_tokenize_str
        self.letters = (
            self._letter_spellings() if _preserves_letter_runs(definition) else None
        )

        to_bytes, self.gap = (
            (_token_to_bytes, b"") if definition["decoder"] else (str.encode, b" ")
        )
        token_bytes = {i: to_bytes(token) for token, i in self.ids.items()}
        token_bytes |= {i: token.encode() for token, i in self.special_ids.items()}
        self.spellings = pa.array(
            [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)], pa.binary()
        )

    def encode_chunk(self, word_ids: Mapping[str, bytes], chunk: bytes) -> bytes:
        if self.letters and chunk.removeprefix(b" ").isalpha():
            return word_ids[chunk.decode().translate(self.letters)]
        packed = []
        for segment in self.special.split(chunk.decode()):
            if segment in self.special_ids:
                packed.append(pack("<i", self.special_ids[segment]))
            else:
                packed += [
                    word_ids[word] for word, _ in self.split(self.normalize(segment))
                ]
        return b"".join(packed)

    def encode_word(self, word: str) -> bytes:
        chars = [*word[:-1], word[-1] + self.word_end]
        ids = self.merges.apply(
            [symbol for symbol in map(self.ids.get, chars) if symbol is not None]
        )
        return pack(f"<{len(ids)}i", *ids)

    def _letter_spellings(self) -> dict[int, str | None]:
        """Build a translation table that normalizes and pre-tokenizes ASCII letters and a leading space."""

        def preprocess(text: str) -> str:
            return "".join(word for word, _ in self.split(self.normalize(text)))

        space = preprocess(" a").removesuffix(preprocess("a")) or None
        return str.maketrans(
            {" ": space, **{letter: preprocess(letter) for letter in ascii_letters}}
        )


_CHAR_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 256)
)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1", errors="replace")


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find chunk boundaries that no token can span, so that chunks can be encoded independently of their context.

    Texts are split before a space or line feed that follows a visible ASCII character, before a space that
    precedes one, and before a period or comma that follows a letter in a-z.
    """
    is_visible = data - np.uint8(0x21) < 0x5E
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= (data[:-1] - np.uint8(ord("a")) < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _get_pipeline_steps(definition: dict, name: str, members: str) -> list[dict]:
    stage = definition[name]
    return stage.get(members, [stage]) if stage else []


def _preserves_letter_runs(definition: dict) -> bool:
    """Return whether ASCII letters with an optional leading space always form one word, mapped letter by letter."""

    def is_character_level(step: dict) -> bool:
        if step["type"] == "Replace":
            return (
                step["pattern"] == {"Regex": SPACE_PATTERN} and step["content"] == " "
            )
        if step["type"] == "Split":
            return (
                step["pattern"] == {"Regex": WORD_PATTERN}
                and step["behavior"] == "Removed"
                and step["invert"]
            )
        return step["type"] in CHARACTER_LEVEL_STEPS

    steps = _get_pipeline_steps(
        definition, "normalizer", "normalizers"
    ) + _get_pipeline_steps(definition, "pre_tokenizer", "pretokenizers")
    has_alphabetic_token = any(
        token["content"].isalpha() for token in definition["added_tokens"]
    )
    return all(map(is_character_level, steps)) and not has_alphabetic_token


def _validate_definition(definition: dict) -> None:
    get_steps = partial(_get_pipeline_steps, definition)
    model = definition["model"]
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
    if model.get("type") != "BPE":
        unsupported.append("a model other than BPE")
    if any(
        step["type"] in ("Prepend", "Strip")
        for step in get_steps("normalizer", "normalizers")
    ):
        unsupported.append("a normalizer that treats the ends of a text specially")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        unsupported.append("a pre-tokenizer that is not byte-level, or adds a space")
    if any(step["type"] != "ByteLevel" for step in get_steps("decoder", "decoders")):
        unsupported.append("a decoder that is not byte-level")
    if any(
        token[flag]
        for token in definition["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        unsupported.append("added tokens that depend on their neighbours")
    if any(
        re.search(r"[ \n]|[a-z][.,]", token["content"])
        for token in definition["added_tokens"]
    ):
        unsupported.append("added tokens that hold white space or punctuated words")
    if unsupported:
        raise ValueError(
            f"The tokenizer file uses what is not supported: {', '.join(unsupported)}."
        )
