"""Render conversation turns as training text with a loss mask, and verify that the rendering is lossless."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    floor,
    isnull,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from linecycle.llm.corpus import null_to_empty
from linecycle.llm.template_compiler import compile_template
from linecycle.operators.joins import semi_join, anti_join, stack
from linecycle.operators.ranking import with_row_number
from linecycle.sources.folders import delete_materialized, materialize

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class ChatFormat:
    """A template, the constants that it names, and the control strings that no role or text may show.

    A control string is broken by putting ``escape_mark`` after its first character, and the mark itself is doubled.
    That can always be undone, and leaves ordinary text as it is.
    """

    template: str
    control_strings: Sequence[str]
    constants: Mapping[str, object] = field(default_factory=dict)
    escape_mark: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape_mark) != 1 or any(
            len(s) < 2 or self.escape_mark in s for s in self.control_strings
        ):
            raise ValueError(
                "the escape mark must be one character, and a control string two or more other ones"
            )

    def escape(self, text: str) -> str:
        """The text without any control string in it."""
        matched_tokens = [
            token
            for token in (self.escape_mark, *self.control_strings)
            if token in text
        ]
        if not matched_tokens:
            return text
        first_char_pattern = f"(?s)(?={'|'.join(map(re.escape, matched_tokens))})."
        return re.sub(
            first_char_pattern, lambda match: match[0] + self.escape_mark, text
        )

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return re.sub(f"(?s){re.escape(self.escape_mark)}(.)", r"\1", text)


STANDARD_FORMAT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {{- '<|role|>' + message.role + '<|text|>' -}}
            {%- if message.role in trained_roles -%}
                {%- generation -%} {{- message.content -}} {%- endgeneration -%}
            {%- else -%}
                {{- message.content -}}
            {%- endif -%}
            {{- '<|end|>' + '\\n' -}}
        {%- endfor -%}
        {{- '<|role|>assistant<|text|>' if prompt_for_reply else eos_token -}}
    """,
    # The template's own markers, plus the instruction tags often reserved by tokenizers that use <s> and </s>.
    control_strings=(
        "<s>",
        "</s>",
        "<|role|>",
        "<|text|>",
        "<|end|>",
        "[INST]",
        "[/INST]",
    ),
    constants={
        "bos_token": "<s>",
        "eos_token": "</s>",
        "trained_roles": ("assistant",),
        "prompt_for_reply": False,
    },
)
_STANDARD_TURN_PATTERN = re.compile(
    r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = STANDARD_FORMAT,
    part_turns: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Each conversation yields one row per non-empty range of ``part_turns`` turn numbers, or several if tied or null
    turn numbers put more than ``part_turns`` messages in a range. Very long conversations are thus spread across
    tasks, while typical ones fit in one row. Output columns are ``conv_id``, ``part`` (zero-based), ``n_parts``,
    ``text`` and ``loss_spans`` (the code point ranges of ``text`` inside generation blocks). The template treats the
    conversation as a whole, so concatenating the parts gives the full rendering.

    Messages have a ``role`` and ``content``, both escaped and empty if null. They are sorted by turn (nulls last), then
    by role and text; duplicate rows are preserved. Rows with a null ``conv_id`` form a single conversation.
    """
    template = compile_template(chat_format.template, chat_format.constants)
    rendered_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    def render_part(
        messages: list[dict[str, str]], before: int, total: int
    ) -> tuple[str, list[tuple[int, int]]]:
        escaped = [
            {name: chat_format.escape(message[name]) for name in ("role", "content")}
            for message in messages
        ]
        return template.render(escaped, before, total)

    @arrow_udf(_RENDERED_SCHEMA)
    def render_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for parts in _iter_row_chunks(batches):
            yield pa.array([render_part(**part) for part in parts], rendered_type)

    rendered = render_udf(struct("messages", "before", "total")).alias("rendered")
    parts_df = _group_into_parts(turns_df, part_turns).select(
        "key.conv_id", "part", "n_parts", rendered
    )
    return parts_df.select("conv_id", "part", "n_parts", "rendered.*")


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations in the standard format and compute digests for reconciliation with the source data.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. ``formatted_chars`` is the total rendered length.

    Parts must be hashed in order, so each multi-part conversation is streamed through one task in small chunks.
    Single-part conversations are processed without a shuffle.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (part for parts in _iter_row_chunks(batches) for part in parts),
            itemgetter("conv_id"),
        )
        digests = (
            {"conv_id": conv_id, **_compute_digest(parts)}
            for conv_id, parts in conversations
        )
        while rows := list(islice(digests, _ROWS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    multipart_df = (
        formatted_df.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted_df.where("n_parts = 1")
        .mapInArrow(digest_partition, schema)
        .union(multipart_df.mapInArrow(digest_partition, schema))
    )


def _group_into_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Return each part's sorted ``messages`` and position in its conversation. Only ``messages`` shuffles text."""
    by_part = _assign_part_keys(turns_df, part_turns).groupBy("key")
    conv_window = Window.partitionBy("key.conv_id")
    running_window = conv_window.orderBy(col("key.range").asc_nulls_last(), "key.piece")
    positions_df = by_part.count().select(
        "key",
        (row_number().over(running_window) - 1).alias("part"),
        count("*").over(conv_window).alias("n_parts"),
        (F.sum("count").over(running_window) - col("count")).alias("before"),
        F.sum("count").over(conv_window).alias("total"),
    )
    return by_part.agg(sort_array(collect_list("message")).alias("messages")).join(
        positions_df, "key"
    )


def _assign_part_keys(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each ``message`` a part ``key``, with at most ``part_turns`` messages per key.

    Messages in an oversized turn range are numbered using range partitioning, then split by row number.
    """
    key = struct("conv_id", floor(col("turn") / part_turns).alias("range")).alias("key")
    message_cols = null_to_empty("role").alias("role"), null_to_empty("text").alias(
        "content"
    )
    messages_df = turns_df.select(
        key,
        struct(isnull("turn").alias("unnumbered"), "turn", *message_cols).alias(
            "message"
        ),
    )
    skewed_keys_df = materialize(
        messages_df.groupBy("key").count().where(col("count") > part_turns)
    )

    # The ids break ties between duplicate rows. Materialize them so they stay stable across task retries.
    skewed_df = materialize(
        semi_join(messages_df, skewed_keys_df, "key").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    numbered_df = with_row_number(skewed_df, "key", ["message", "id"], "number")
    delete_materialized(skewed_df)
    part_key = (
        col("key").withField("piece", ceil(col("number") / part_turns)).alias("key")
    )
    return stack(anti_join(messages_df, skewed_keys_df, "key"), numbered_df).select(
        part_key, "message"
    )


def _iter_row_chunks(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def _compute_digest(parts: Iterable[dict]) -> dict[str, int | str]:
    unescape = STANDARD_FORMAT.unescape
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in _STANDARD_TURN_PATTERN.findall(part["text"]):
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
