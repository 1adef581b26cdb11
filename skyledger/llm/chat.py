"""Chat templating for training: render each conversation as one text, with the spans of its loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, substring, xxhash64

from skyledger.llm.batches import map_partition_rows
from skyledger.llm.templates import Template
from skyledger.operators.ordering import GroupOrder
from skyledger.operators.sampling import MIN_SLICE_ROWS

PART_CHARS = 1_000_000

_FORMATTED_SCHEMA = "conv_id long, first_turn long, is_whole boolean, text string, loss_spans array<struct<start:long,end:long>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the ``control_strings`` that its ``escape`` filter escapes in messages."""

    source: str
    control_strings: Sequence[str]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;0-9][^&]*", control) for control in self.control_strings
        ):
            raise ValueError(
                "a control string may not be empty or overlap a character reference such as '&#60;'"
            )

    def compile(self) -> Template:
        """Compile the template with its constants and the ``escape`` filter."""
        return Template.compile(self.source, self.constants, {"escape": self.escape})

    def escape(self, text: str) -> str:
        """Replace each control string's first character with a character reference: ``</s>`` becomes ``&#60;/s>``."""
        return self._to_escape.sub(lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return self._references.sub(lambda match: chr(int(match[0][2:-1])), text)

    @cached_property
    def _references(self) -> re.Pattern:
        return re.compile(
            "|".join(
                f"&#{ord(control[0])};" for control in (*self.control_strings, "&")
            )
        )

    @cached_property
    def _to_escape(self) -> re.Pattern:
        reserved = [*self.control_strings, *self._references.pattern.split("|")]
        return re.compile(
            "|".join(
                f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in reserved
            )
        )


INSTRUCT = ChatFormat(
    """{{ bos }}
    {%- for message in messages %}
        {%- set content = message.content | escape %}
        {%- if message.role == "user" -%}
            [INST]{{ content }}[/INST]
        {%- elif message.role == "assistant" -%}
            [REPLY]{% generation %}{{ content }}{% endgeneration %}{{ eos }}
        {%- else -%}
            [ROLE]{{ message.role | escape }}[TEXT]{{ content }}[/ROLE]
        {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %}[REPLY]{% endif %}""",
    ("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[TEXT]", "[/ROLE]"),
    {"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
)
_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST](?P<user>.*?)\[/INST]|\[REPLY](?P<assistant>.*?)</s>|\[ROLE](?P<role>.*?)\[TEXT](?P<other>.*?)\[/ROLE]",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    part_chars: int = PART_CHARS,
    task_turns: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as ``text`` with ``loss_spans`` in code points.

    Each conversation produces one row, flagged ``is_whole``. A conversation longer than ``part_chars`` characters is
    instead split into parts at turn boundaries; concatenating them in ``first_turn`` order gives the same rendering.
    A conversation with more than about ``task_turns`` turns is also split across tasks.

    Null roles and texts are treated as empty, null turns sort last, and rows with a null id form one conversation.
    Rows with the same turn number are all rendered, ordered by role and text. Other columns are ignored.
    """
    template = chat_format.compile()
    role = coalesce("role", lit(""))
    content = coalesce("text", lit(""))
    # Bound the size of the tie-breaker, because sort keys are broadcast as boundaries to split large conversations.
    sort_key = struct(
        col("turn").isNull(),
        "turn",
        substring(role, 1, 64),
        substring(content, 1, 64),
        xxhash64(role, content),
    )
    rows = turns.select(
        col("conv_id").cast("long"),
        sort_key.alias("place"),
        role.alias("role"),
        content.alias("content"),
    )
    order = GroupOrder.fitted_to(rows, ["conv_id"], ["place"], task_turns)
    numbered = order.running_total(rows, lit(1), "number", group_total="total").drop(
        "place"
    )

    def render_partition(numbered_turns: Iterable[dict]) -> Iterator[tuple]:
        for part in _chunk_turns(numbered_turns, part_chars):
            first_turn = part[0]["number"] - 1
            total_turns = part[0]["total"]
            rendered = template.render(
                [{"role": turn["role"], "content": turn["content"]} for turn in part],
                first_turn,
                total_turns,
            )
            yield part[0]["conv_id"], first_turn, len(
                part
            ) == total_turns, rendered.text, rendered.generated

    return map_partition_rows(numbered, _FORMATTED_SCHEMA, render_partition)


def _chunk_turns(turns: Iterable[dict], part_chars: int) -> Iterator[list[dict]]:
    """Yield size-bounded chunks of consecutive turns from the same conversation."""
    part, size = [], 0
    for turn in turns:
        is_consecutive = part and (turn["conv_id"], turn["number"]) == (
            part[-1]["conv_id"],
            part[-1]["number"] + 1,
        )
        if part and (not is_consecutive or size >= part_chars):
            yield part
            part, size = [], 0
        part.append(turn)
        size += len(turn["role"]) + len(turn["content"]) + 1
    if part:
        yield part


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a full or partial conversation in the ``INSTRUCT`` format."""
    for match in _INSTRUCT_TURN_PATTERN.finditer(text):
        role = (
            INSTRUCT.unescape(match["role"])
            if match.lastgroup == "other"
            else match.lastgroup
        )
        yield role, INSTRUCT.unescape(match[match.lastgroup])


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Parse ``INSTRUCT`` conversations into digests for checking that formatting is lossless and the mask is correct.

    Returns, per conversation: ``n_turns``; ``turns_sha256``, over each turn's role, newline, text and newline;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and ``formatted_chars``. Partial
    digests cannot be merged, so the parts of a long conversation are streamed sequentially through a single task.
    """
    partially_digested = map_partition_rows(
        formatted,
        f"{_FORMATTED_SCHEMA}, digests struct<{_DIGEST_SCHEMA}>",
        _digest_whole_conversations,
    ).repartition("conv_id")
    return map_partition_rows(
        partially_digested.sortWithinPartitions("conv_id", "first_turn"),
        _DIGEST_SCHEMA,
        _digest_parts,
    )


def _digest_whole_conversations(formatted: Iterable[dict]) -> Iterator[tuple]:
    """Replace each unsplit conversation with its digests, so that only the text of split ones is shuffled."""
    for row in formatted:
        if row["is_whole"]:
            yield row["conv_id"], 0, True, None, None, _compute_digests(
                row["conv_id"], [row]
            )
        else:
            yield row["conv_id"], row["first_turn"], False, row["text"], row[
                "loss_spans"
            ], None


def _digest_parts(ordered: Iterable[dict]) -> Iterator[tuple]:
    for (conv_id, precomputed), rows in groupby(
        ordered, itemgetter("conv_id", "digests")
    ):
        yield (
            tuple(precomputed.values())
            if precomputed
            else _compute_digests(conv_id, rows)
        )


def _compute_digests(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = INSTRUCT.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
