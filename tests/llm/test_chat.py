"""Test that conversations round-trip through formatting and parsing. All turns in this module are synthetic."""

import hashlib
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tallyfit.llm.chat import CHATML, INSTRUCT, ChatTemplate, format_conversations
from tallyfit.llm.jobs import SCHEMAS, conversation_digests
from tallyfit.sources.tables import create_small_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 0, "user", "ends in a backslash \\"),
    (1, None, "assistant", "last \U0001f600"),
    (2, 0, None, None),
    (2, 1, "tool[/ROLE]\n", ""),
    (2, 2, "assistant", None),
    (2, 3, "assistant", "twice"),
    (2, 3, "assistant", "twice"),
    (2, 3, "assistant", "a tie"),
    (None, -5, "system", "<|im_end|> é"),
    (3, 2**62, "assistant", generate_text("long", 50_000)),
    *((4, i // 2, ("user", "assistant")[i % 2], f"turn {i}") for i in range(5000)),
]


def create_turns_df(spark, turns):
    return with_conflicting_columns(
        create_small_df(spark, turns, SCHEMAS["conversations"]).repartition(3)
    )


def expected_digests(turns):
    filled_turns = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    ]
    filled_turns.sort(
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:])
    )
    for conv_id, conv_turns in groupby(filled_turns, lambda row: row[0]):
        conv_turns = [row[2:] for row in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1]


def check_round_trip(spark, turns, template=INSTRUCT):
    digests_df = conversation_digests(create_turns_df(spark, turns), template)
    assert_rows(digests_df.drop("formatted_chars"), expected_digests(turns))


def test_formats_conversation_with_loss_spans(spark):
    turns = [
        (7, 0, "system", "Sé brief"),
        (7, 1, "user", "Hi"),
        (7, 2, "assistant", "a</s>b"),
        (7, 3, "tool", "42"),
    ]
    (row,) = format_conversations(create_turns_df(spark, turns)).collect()
    assert (
        row.formatted
        == r"[SYS] Sé brief [/SYS][INST] Hi [/INST]<s>a<\/s>b</s>[ROLE]tool[/ROLE]42</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"a<\/s>b"]


def test_sample_and_empty_tables_round_trip(spark, sample):
    turns = pq.read_table(f"{sample.folder}/conversations.parquet").to_pylist()
    check_round_trip(spark, [tuple(turn.values()) for turn in turns])
    check_round_trip(spark, [])


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_edge_case_turns_and_fuzzed_control_tokens_round_trip(
    spark, as_if_large, template
):
    rng = random.Random(0)
    fragments = [
        part
        for control in template.controls
        for part in (control, control[:1], control[1:], control[:-1])
    ]

    def generate_fuzz_text():
        return "".join(
            rng.choices([*fragments, "\\", " ", "\n", "$0"], k=rng.randrange(6))
        )

    fuzzed_turns = [
        (
            10 + i // 4,
            i,
            rng.choice(["user", "assistant", "system", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for i in range(1200)
    ]
    check_round_trip(spark, EDGE_CASE_TURNS + fuzzed_turns, template)


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns_df = create_turns_df(
        spark, [(1, i if i < 20 else None, "assistant", f"{i:02}") for i in range(40)]
    )
    parts = format_conversations(turns_df, turns_per_part=8).orderBy("part").collect()
    assert [len(part.loss_spans) for part in parts] == [8, 8, 4, 8, 8, 4]
    assert "".join(part.formatted for part in parts) == "".join(
        f"<s>{i:02}</s>" for i in range(40)
    )


@pytest.mark.parametrize("conv_id", [1, None])
def test_long_conversation_is_parsed_across_multiple_partitions(
    spark, as_if_large, tmp_path, conv_id
):
    class PartitionTrackingTemplate(ChatTemplate):
        def read_turns(self, formatted):
            (tmp_path / str(TaskContext.get().partitionId())).touch()
            return ChatTemplate.read_turns(self, formatted)

    turns = [
        (conv_id, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(8000)
    ]
    digests_df = conversation_digests(
        create_turns_df(spark, turns), PartitionTrackingTemplate(**vars(INSTRUCT))
    )
    assert_rows(digests_df.drop("formatted_chars"), expected_digests(turns))
    assert len(list(tmp_path.iterdir())) > 1


def test_template_rejects_marker_that_can_collide_with_text():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(
            controls=("<a>",), before_role="<a>", after_role=": ", footer="<a>"
        )
