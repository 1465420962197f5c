"""Format conversations for training using vectorized byte copies, with a loss mask and reversible escaping."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.llm.arrays import (
    split_batch_by_size,
    get_string_buffers,
    expand_ranges,
    get_lengths,
    lengths_to_offsets,
    to_binary,
)
from tallyfit.llm.frames import quoted_col, sanitize_text
from tallyfit.operators.batchwise import get_parent_indices, lookup_indices, to_lists

ESCAPE = "\\"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit the turns of a conversation.

    If a turn's role is in ``roles``, its text is wrapped in that role's header and footer. Any other turn is
    rendered as ``before_role``, the role, ``after_role``, the text and ``footer``. Every marker must contain
    one of the ``controls`` strings, which never occur in an escaped role or text.
    """

    controls: Sequence[str]
    before_role: str
    after_role: str
    footer: str
    roles: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        markers = [
            self.before_role,
            self.after_role,
            self.footer,
            *(m for pair in self.roles.values() for m in pair),
        ]
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "A control string needs at least two characters and no backslash."
            )
        if not all(
            any(control in marker for control in self.controls) for marker in markers
        ):
            raise ValueError("Every marker must hold a control string.")

    def escape(self, text: Column) -> Column:
        r"""Double each backslash, and insert one after the first character of each control string: ``<\/s>``."""
        control_pattern = "|".join(map(re.escape, self.controls))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted part, yielding the original role and text of each turn."""
        pos = 0
        while pos < len(formatted):
            for role, (header, footer) in self.roles.items():
                if formatted.startswith(header, pos):
                    start = pos + len(header)
                    break
            else:
                if not formatted.startswith(self.before_role, pos):
                    raise ValueError(f"No turn starts at character {pos}.")
                role_end = formatted.index(self.after_role, pos + len(self.before_role))
                role = self.unescape(formatted[pos + len(self.before_role) : role_end])
                start = role_end + len(self.after_role)
                footer = self.footer
            end = formatted.index(footer, start)
            yield role, self.unescape(formatted[start:end])
            pos = end + len(footer)


INSTRUCT = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SYS]",
        "[/SYS]",
        "[ROLE]",
        "[/ROLE]",
    ),
    roles={
        "system": ("[SYS] ", " [/SYS]"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    before_role="[ROLE]",
    after_role="[/ROLE]",
    footer="</s>",
)
CHATML = ChatTemplate(
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    before_role="<|im_start|>",
    after_role="<|im_sep|>",
    footer="<|im_end|>",
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Apply a chat template to a table of turns, returning ``key``, ``part``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` locates the text of ``trained_roles`` in ``formatted``, as 0-based ``start`` and ``end`` code
    point offsets. Each conversation produces one row, unless its turn count or turn numbers overflow
    ``turns_per_part``. It is then split into parts that separate tasks can format; concatenate them in
    ``part`` order to get the full conversation.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are preserved.
    A null role or text is treated as an empty string. Rows with a null key form a single conversation.
    """
    input_df = turns_df.select(
        quoted_col(key).alias("key"),
        F.coalesce(
            F.floor(quoted_col(turn) / turns_per_part), F.lit(2**63 - 1)
        ).alias("block"),
        quoted_col(turn).alias("turn"),
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )
    turn_window = Window.partitionBy("key", "block").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    escaped_turn = F.struct(
        "place",
        template.escape(F.col("role")).alias("role"),
        template.escape(F.col("text")).alias("text"),
        F.col("role").isin(*trained_roles).alias("trained"),
    )
    parts_df = (
        input_df.withColumn("place", F.row_number().over(turn_window) - 1)
        .groupBy(
            "key", "block", F.floor(F.col("place") / turns_per_part).alias("piece")
        )
        .agg(
            F.sort_array(F.collect_list(escaped_turn)).alias("turns"),
            F.sum(F.octet_length("text")).alias("bytes"),
        )
        .select("key", F.array("block", "piece").alias("part"), "turns", "bytes")
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(batch, batch["bytes"].to_numpy()):
                formatted, spans = _format_batch(chunk["turns"], template)
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "part": chunk["part"],
                        "text": formatted,
                        "spans": spans,
                    }
                )

    key_type = input_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, part array<bigint>, text string, spans array<struct<start: bigint, end: bigint>>"
    return parts_df.mapInArrow(format_partition, schema).toDF(
        key, "part", "formatted", "loss_spans"
    )


def _format_batch(
    conversations: pa.Array, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Copy a batch's markers, roles and texts into one buffer, and return the formatted strings and loss spans."""
    turns = conversations.flatten()
    roles = turns.field("role")
    texts = turns.field("text")
    # Roles without dedicated markers get index -1, which selects the fallback at the end of each list below.
    role_indices = lookup_indices(pa.array(list(template.roles), roles.type), roles)
    turn_indices = np.arange(len(turns))
    # The five segments of a turn, each as a string array and a per-turn index into that array.
    segments = [
        (
            pa.array(
                [
                    *(header for header, _ in template.roles.values()),
                    template.before_role,
                ]
            ),
            role_indices,
        ),
        (pc.if_else(role_indices < 0, roles, ""), turn_indices),
        (pa.array([*("" for _ in template.roles), template.after_role]), role_indices),
        (texts, turn_indices),
        (
            pa.array(
                [*(footer for _, footer in template.roles.values()), template.footer]
            ),
            role_indices,
        ),
    ]
    first_segments = lengths_to_offsets(get_lengths(conversations)) * len(segments)

    lengths = np.column_stack(
        [get_lengths(strings)[indices] for strings, indices in segments]
    )
    byte_offsets = lengths_to_offsets(lengths.ravel())
    dst_offsets = byte_offsets[:-1].reshape(lengths.shape)
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, (strings, indices) in enumerate(segments):
        data, src_offsets = get_string_buffers(strings)
        output[expand_ranges(dst_offsets[:, i], lengths[:, i])] = data[
            expand_ranges(src_offsets[:-1][indices], lengths[:, i])
        ]

    char_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.utf8_length(s).to_numpy()[indices] for s, indices in segments]
        ).ravel()
    )
    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    row_indices = get_parent_indices(conversations)[is_trained]
    starts, ends = (
        char_offsets[:-1].reshape(lengths.shape)[is_trained, -2:].T
        - char_offsets[first_segments[row_indices]]
    )
    spans = to_lists(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        row_indices,
        len(conversations),
    )
    return to_binary(output, byte_offsets[first_segments]).view(pa.string()), spans
