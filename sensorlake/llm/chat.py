"""Chat formatting for fine-tuning, with loss masks aligned to token offsets.

Each turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>`. The three markers are special tokens, so no token
crosses the boundary of a turn's text. A conversation is rendered in full and tokenized once, and each token is then
matched against the sorted loss spans by binary search.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Collection, Iterable, Iterator
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, ceil, coalesce, col, expr, length, lit
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.frames import broadcast_if_small
from sensorlake.llm.offsets import OffsetTokenizer, Tokens, load_offset_tokenizer
from sensorlake.llm.tasks import ship_package_to_executors
from sensorlake.session import checkpointed

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
MAX_PART_CHARS = 500_000

_MARKER_CHARS = len("".join(MARKERS))
_ROWS_PER_BATCH = 64
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "divided": pa.bool_(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
# `said` and `learnt` hold the raw bytes to hash if the conversation is split, and precomputed digests otherwise.
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "divided": pa.bool_(),
        "said": pa.binary(),
        "learnt": pa.binary(),
    }
    | dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"],
        pa.int64(),
    )
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)


def escape(text: str) -> str:
    """Escape control strings by adding a backslash wherever "<" and "|" are separated by zero or more backslashes."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse `escape` and return the original text."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def format_chats(
    turns: DataFrame,
    tokenizer_path: str,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_end: bool = False,
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Apply the chat template to each conversation, tokenize it and compute its loss mask.

    Input columns: `conv_id`, `turn`, `role` and `text`.
    Output columns: `conv_id`, `part`, `divided`, `text`, `input_ids` and `loss_mask`.

    `tokenizer_path` is a `tokenizers` file or a ".tiktoken" rank file. The latter is several times faster.

    The mask covers the text of turns in `loss_roles`, plus their end markers if `loss_on_end` is set. A conversation
    produces one row, with part 0, unless it exceeds `part_chars`. It is then flagged as `divided` and split at turn
    boundaries into parts with ascending numbers, distributed across tasks. Concatenating the parts' token ids gives
    those of the full conversation. A single turn is never split.

    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty. Rows with a null `conv_id` are dropped, and other columns are ignored. Empty
    input produces no rows.
    """
    ship_package_to_executors(turns.sparkSession)
    tokenizer = turns.sparkSession.sparkContext.broadcast(
        _load_chat_tokenizer(tokenizer_path)
    )
    turns = turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, section, is_split), rows in itertools.groupby(
            _iter_rows(batches), itemgetter(0, 1, 2)
        ):
            for part, part_turns in enumerate(
                _split_into_parts(map(itemgetter(3, 4), rows), part_chars),
                section << 32,
            ):
                text, loss_spans = _render_turns(part_turns, loss_roles, loss_on_end)
                tokens = tokenizer.value.encode(text)
                yield conv_id, part, is_split, text, tokens.ids, _compute_overlap_mask(
                    tokens, loss_spans
                )

    return (
        _with_section(turns, part_chars)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "section", "divided", "role", "text")
        .mapInArrow(
            lambda batches: _to_record_batches(
                format_partition(batches), _FORMATTED_SCHEMA
            ),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
    )


def compute_chat_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute digests per `conv_id` for auditing the output of `format_chats` against its source.

    `n_turns` and `turns_sha256` (of role, "\\n", text, "\\n" per turn) come from parsing the text. `loss_chars` and
    `loss_sha256` come from decoding the token ids selected by the loss mask. `formatted_chars`, `n_tokens` and
    `loss_tokens` are character and token counts.

    Rows are parsed and decoded map-side, so token ids are never shuffled. Partial SHA-256 digests can't be merged, so
    the decoded parts of a split conversation are streamed through the hash in order, one at a time.
    """
    ship_package_to_executors(formatted.sparkSession)
    tokenizer = formatted.sparkSession.sparkContext.broadcast(
        _load_chat_tokenizer(tokenizer_path)
    )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        return _to_record_batches(
            (_decode_part(row, tokenizer.value) for row in rows), _DECODED_SCHEMA
        )

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(_iter_rows(batches), itemgetter(0))
        return _to_record_batches(
            ((conv_id, *_digest_parts(parts)) for conv_id, parts in conversations),
            _DIGEST_SCHEMA,
        )

    return (
        formatted.select(*_FORMATTED_SCHEMA.names)
        .mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _load_chat_tokenizer(path: str) -> OffsetTokenizer:
    tokenizer = load_offset_tokenizer(path, MARKERS)
    for control_string in tokenizer.control_strings:
        if "<|" not in control_string:
            raise ValueError(
                f"the template can't escape the control string {control_string!r} of {path}"
            )
    return tokenizer


def _with_section(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add the `section` and `divided` columns.

    An oversized conversation is bucketed into equal-width `turn` ranges, one per required part. Others get section 0.
    """
    total_chars = F.sum(length("role") + length("text") + _MARKER_CHARS)
    conversation_stats = turns.groupBy("conv_id").agg(
        ceil(total_chars / part_chars).alias("sections"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").cast("double").alias("last"),
    )
    oversized = broadcast_if_small(
        checkpointed(conversation_stats.where("sections > 1"))
    )
    section = expr(
        "coalesce(floor((turn - first) / (last - first + 1) * sections), sections, 0)"
    )
    is_split = col("sections").isNotNull()
    return turns.join(oversized, "conv_id", "left").withColumns(
        {"section": section, "divided": is_split}
    )


def _split_into_parts(
    turns: Iterable[tuple[str, str]], part_chars: int
) -> Iterator[list[tuple[str, str]]]:
    part, size = [], 0
    for role, text in turns:
        turn_chars = len(role) + len(text) + _MARKER_CHARS
        if part and size + turn_chars > part_chars:
            yield part
            part, size = [], 0
        part.append((role, text))
        size += turn_chars
    yield part


def _render_turns(
    turns: Iterable[tuple[str, str]], loss_roles: Collection[str], loss_on_end: bool
) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and its non-empty loss spans, in order."""
    fragments, loss_spans, offset = [], [], 0
    for role, text in turns:
        header = START + escape(role) + SEPARATOR
        body = escape(text)
        start = offset + len(header)
        offset = start + len(body) + len(END)
        if role in loss_roles and (body or loss_on_end):
            loss_spans.append((start, offset if loss_on_end else start + len(body)))
        fragments += [header, body, END]
    return "".join(fragments), loss_spans


def _compute_overlap_mask(tokens: Tokens, spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the sorted `spans`.

    A token overlaps a span if more spans start before its end than end at or before its start.
    """
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    return starts.searchsorted(tokens.ends, "left") > ends.searchsorted(
        tokens.starts, "right"
    )


def _decode_part(row: tuple[pa.Scalar, ...], tokenizer: OffsetTokenizer) -> tuple:
    conv_id, part, is_split, text = (value.as_py() for value in row[:4])
    ids, mask = (value.values.to_numpy(zero_copy_only=False) for value in row[4:])
    turns = parse_turns(text)
    loss_spans = np.flatnonzero(np.diff(mask, prepend=[False], append=[False])).reshape(
        -1, 2
    )
    loss_text = "".join(
        unescape(tokenizer.decode(ids[start:stop])) for start, stop in loss_spans
    )
    contents = [
        "".join(f"{role}\n{turn_text}\n" for role, turn_text in turns).encode(),
        loss_text.encode(),
    ]
    payloads = (
        contents
        if is_split
        else [hashlib.sha256(content).digest() for content in contents]
    )
    return (
        conv_id,
        part,
        is_split,
        *payloads,
        len(turns),
        len(loss_text),
        len(text),
        len(ids),
        np.count_nonzero(mask),
    )


def _digest_parts(parts: Iterable[tuple]) -> tuple:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = itertools.repeat(0)
    for _, _, is_split, turns_payload, loss_payload, *part_counts in parts:
        totals = list(map(add, totals, part_counts))
        if is_split:
            turns_hasher.update(turns_payload)
            loss_hasher.update(loss_payload)
            turns_payload = turns_hasher.digest()
            loss_payload = loss_hasher.digest()
    n_turns, loss_chars, *other_totals = totals
    return n_turns, turns_payload.hex(), loss_chars, loss_payload.hex(), *other_totals


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch_rows)], schema)
