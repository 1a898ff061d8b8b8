"""Render multi-party conversations as chat training examples, one per participant."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rosterlake.llm.rows import sanitized_text
from rosterlake.operators.joins import join_null_safe, lookup
from rosterlake.operators.running import with_running_aggregate
from rosterlake.runtime import materialize

# Assumed per-message overhead, so that empty messages also count toward the part size.
_MESSAGE_BYTES = 64

_MESSAGE_SORT_COLUMNS = ["lacks_turn", "turn", "speaker", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each message as `begin`, header, newline, text, `end` and a trailing newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"

    def render(self, messages: list[dict], assistant: str) -> dict:
        """Return the rendered `text` and `loss_spans` covering each assistant text and its `end`."""
        parts, spans, offset = [], [], 0
        for message in messages:
            header = f"{self.begin}{self._header(message['speaker'], assistant)}\n"
            body = self._defused(message["text"]) + self.end
            start = offset + len(header)
            if message["speaker"] == assistant:
                spans.append({"start": start, "end": start + len(body)})
            parts += [header, body, "\n"]
            offset = start + len(body) + 1
        return {"text": "".join(parts), "loss_spans": spans}

    def _header(self, speaker: str | None, assistant: str) -> str:
        roles = {assistant: "assistant", self.system_speaker: "system", None: "user"}
        if speaker in roles:
            return roles[speaker]
        return "user name=" + "".join(
            c if c.isalnum() else quote(c, safe="") for c in speaker
        )

    def _defused(self, text: str) -> str:
        for marker in (self.begin, self.end):
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text


def render_perspectives(
    messages: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    In each output row, loss is computed on the messages of `assistant`. Other participants become
    named users, and system messages keep their role. `loss_spans` are half-open character ranges
    in `text`. A conversation has a single `part`, numbered 0, unless it exceeds `part_bytes`, in
    which case it is split at message boundaries into parts with increasing numbers.

    Messages are sorted by turn (nulls last), speaker and text, and are deduplicated. Null text is
    treated as empty, a null speaker is an unnamed user rather than a participant, and null
    `conv_id`s form one conversation. Conversations without participants produce no rows. To prevent
    message injection, template markers in the text are backslash-escaped and special characters in
    names are percent-encoded. Only `conv_id`, `turn`, `text` and the `speaker_column` are read.
    """
    normalized = messages.select(
        "conv_id",
        isnull("turn").alias("lacks_turn"),
        "turn",
        make_valid_utf8(col(speaker_column).cast("string")).alias("speaker"),
        sanitized_text().alias("text"),
        xxhash64("conv_id").alias("conv_hash"),
    ).withColumn("size", octet_length("text").cast("bigint") + _MESSAGE_BYTES)
    sizes = normalized.groupBy("conv_hash").agg(F.sum("size").alias("size"))
    oversized_keys = materialize(
        sizes.filter(col("size") > part_bytes).select("conv_hash")
    )

    perspectives = _group_dialogues(
        lookup(normalized, oversized_keys, "conv_hash", "left_anti")
    )
    if not oversized_keys.isEmpty():
        oversized_rows = lookup(normalized, oversized_keys, "conv_hash", "left_semi")
        perspectives = perspectives.unionByName(
            _split_dialogues(oversized_rows, part_bytes)
        )

    def render_batch(dialogues: pa.Array, assistants: pa.Array) -> pa.Array:
        span = pa.struct({"start": pa.int32(), "end": pa.int32()})
        message_lists = (dialogue.as_py() for dialogue in dialogues)
        rendered = map(template.render, message_lists, assistants.to_pylist())
        return pa.array(
            rendered, pa.struct({"text": pa.string(), "loss_spans": pa.list_(span)})
        )

    render_udf = arrow_udf(
        render_batch, "text string, loss_spans array<struct<start: int, end: int>>"
    )
    return (
        perspectives.filter(col("assistant") != template.system_speaker)
        .withColumn("example", render_udf("messages", "assistant"))
        .select(
            "conv_id",
            "assistant",
            "part",
            size("messages").alias("n_messages"),
            "example.*",
        )
    )


def _collect_messages() -> Column:
    return sort_array(collect_set(struct(*_MESSAGE_SORT_COLUMNS))).alias("messages")


def _group_dialogues(messages: DataFrame) -> DataFrame:
    dialogues = messages.groupBy("conv_id").agg(
        _collect_messages(), lit(0).cast("bigint").alias("part")
    )
    return dialogues.withColumn(
        "assistant", explode(array_distinct("messages.speaker"))
    )


def _split_dialogues(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Split oversized conversations into parts without collecting them into a single row.

    Each part is emitted for every participant in the conversation, even those absent from the part.
    """
    with_offsets = with_running_aggregate(
        messages.distinct(), ["conv_id"], _MESSAGE_SORT_COLUMNS, F.sum, "size", "before"
    )
    part = floor(coalesce("before", lit(0)) / part_bytes).alias("part")
    participants = messages.select(
        "conv_id", col("speaker").alias("assistant")
    ).distinct()
    parts = with_offsets.groupBy("conv_id", part).agg(_collect_messages())
    # Materialize the participants so that adaptive query execution can split a skewed join.
    return join_null_safe(parts, materialize(participants), ["conv_id"])
