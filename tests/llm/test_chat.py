"""Tests for chat formatting and parsing, using synthetic chat turns."""

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from skyledger.llm.chat import (
    INSTRUCT,
    ChatFormat,
    audit_formatted,
    format_conversations,
    parse_turns,
)
from skyledger.llm.tables import read_table
from tests.building import to_multiset, make_df
from tests.llm.building import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}

FRAGMENTS = [
    *INSTRUCT.control_strings,
    "&",
    "#",
    "60;",
    "&#38;",
    "&#91;",
    "<",
    "/s>",
    "[",
    "user",
    "\n",
    "é",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def make_turns_df(spark, rows):
    return make_df(spark, TURN_SCHEMA, [dict(zip(TURN_SCHEMA, row)) for row in rows])


def digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected[conv_id, len(turns), full_hash, len(loss_text), loss_hash] = 1
    return expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(conversation):
    rendered = INSTRUCT.compile().render(
        [{"role": role, "content": text} for role, text in conversation]
    )
    assert list(parse_turns(rendered.text)) == conversation
    assert not any(
        control in INSTRUCT.escape(text)
        for _, text in conversation
        for control in INSTRUCT.control_strings
    )


def test_formats_conversation_with_loss_spans_on_assistant_replies(spark):
    rows = [
        (1, 2, "assistant", "😀 </s>"),
        (1, 0, "system", "R&D"),
        (1, 1, "user", "hi"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.text
        == "<s>[ROLE]system[TEXT]R&D[/ROLE][INST]hi[/INST][REPLY]😀 &#60;/s></s>"
        and row.is_whole
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 &#60;/s>"]


def test_custom_format_escapes_its_own_control_strings(spark):
    source = "{% for m in messages %}{{ m.role }}: {{ m.content | escape }}{{ end }}{% endfor %}"
    custom_format = ChatFormat(source, ["<|end|>"], {"end": "<|end|>"})
    assert (
        format_conversations(
            make_turns_df(spark, [(1, 0, "a", "<|end|>")]), custom_format
        )
        .first()
        .text
        == "a: &#60;|end|><|end|>"
    )


def test_sample_conversations_round_trip(spark, corpus):
    turns_df = read_table(spark, corpus, "conversations")
    assert to_multiset(
        audit_formatted(format_conversations(turns_df)).drop("formatted_chars")
    ) == digests(turns_df.collect())


def test_edge_case_turns_round_trip(spark):
    rows = [
        (conv_id, turn, role, text)
        for conv_id in (None, 1)
        for turn in (None, 5, 5)
        for role in (None, "user", "assistant")
        for text in EDGE_CASE_TEXTS
    ] + [(2, turn, "assistant", "é</s>" * 300_000) for turn in (0, 1)]
    audit_df = audit_formatted(
        format_conversations(with_conflicting_columns(make_turns_df(spark, rows)))
    )
    assert to_multiset(audit_df.drop("formatted_chars")) == digests(rows)
    assert audit_formatted(format_conversations(make_turns_df(spark, []))).isEmpty()


def test_large_conversation_is_split_across_tasks_without_changing_text(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"text {turn}")
        for turn in range(5000)
    ]
    (unsplit,) = format_conversations(make_turns_df(session, rows)).collect()
    parts_df = format_conversations(
        make_turns_df(session, rows), part_chars=4000, task_turns=400
    )
    parts = parts_df.withColumn("task", spark_partition_id()).collect()
    assert "".join(part.text for part in sorted(parts)) == unsplit.text
    assert (
        len({part.task for part in parts}) > 2
        and max(len(part.text) for part in parts) < 8000
    )
    assert to_multiset(audit_formatted(parts_df)) == {
        (*digest, len(unsplit.text)): 1 for digest in digests(rows)
    }


def test_audit_renders_conversations_only_once(spark, plan_of):
    turns_df = spark.range(3).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hello' AS text"
    )
    assert (
        plan_of(audit_formatted(format_conversations(turns_df))).count("Range (") == 1
    )
