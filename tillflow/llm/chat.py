"""Format conversations as training text with a loss mask and attachment metadata."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.arrays import get_lengths, offsets
from tillflow.llm.chat_parts import (
    Attachment,
    TokenExpansion,
    PartFlattener,
    parse_part,
)
from tillflow.llm.chat_template import (
    BOS_TOKEN,
    PLACEHOLDERS,
    split_on_control_strings,
    escape,
    get_role_markers,
    parse_turns,
    unescape,
)
from tillflow.llm.frames import text_or_empty
from tillflow.llm.tokens import Encoder, broadcast_encoder

_FORMATTED_SCHEMA = """conv_id long, section long, segment int, formatted string,
    loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<type: string, uri: string, tokens: long, position: long>>, n_tokens long"""

_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_attachments long, n_tokens long"""

_CHARS_PER_BATCH = 1 << 21
_ROWS_PER_SLICE = 256


def to_text_turns(conversations: DataFrame) -> DataFrame:
    """Convert rows with a plain `text` column to turns with a single text part."""
    part = F.struct(F.lit("text").alias("type"), text_or_empty())
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_chats(
    turns: DataFrame,
    expansion: TokenExpansion = TokenExpansion(),
    tokenizer_file: str | None = None,
    section_turns: int = 1024,
    segment_chars: int = 1 << 22,
) -> DataFrame:
    """Apply `chat_template` to turns (`conv_id`, `turn`, `role`, `parts` as in `chat_parts.PARTS_SCHEMA`).

    Returns `conv_id`, `section`, `segment`, the `formatted` text, `loss_spans` covering the assistant's text,
    the ordered `attachments` with their placeholder positions, and `n_tokens`. The token count includes one
    token per control string and the expanded size of each attachment. Positions are code point offsets.

    Each conversation produces one row unless it is very large. Every `section_turns` turn numbers form a
    section that can be formatted in its own task, and a section starts a new segment after `segment_chars`
    characters. Each row is a well-formed chat; ordering by section and segment recovers all turns.

    Null turn numbers sort last. Ties are broken by role and parts, and duplicate turns are kept. A null role
    or text is treated as empty, null parts are skipped, and rows with a null `conv_id` are dropped.
    """
    get_encoder = broadcast_encoder(turns.sparkSession, tokenizer_file)
    schema = _ddl_to_arrow_schema(_FORMATTED_SCHEMA)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _batch_segments(
            _build_segments(_iter_rows(batches), expansion, segment_chars)
        ):
            _count_tokens(segments, get_encoder())
            yield pa.RecordBatch.from_pylist(segments, schema)

    turn = F.col("turn").cast("long")
    section = F.coalesce(
        F.call_function("div", turn, F.lit(section_turns)), F.lit(2**63 - 1)
    ).alias("section")
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    turns = turns.select(
        F.col("conv_id").cast("long"), section, turn, role, "parts"
    ).where("conv_id IS NOT NULL")
    sorted_turns = turns.repartition("conv_id", "section").sortWithinPartitions(
        *turns.columns
    )
    return sorted_turns.mapInArrow(format_partition, _FORMATTED_SCHEMA)


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and return counts and digests for each conversation.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` and `loss_chars`
    cover the unescaped text in the loss spans. Segments are hashed incrementally, one in memory at a time.
    """
    schema = _ddl_to_arrow_schema(_DIGEST_SCHEMA)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            _compute_digest(*conversation)
            for conversation in groupby(_iter_rows(batches), itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _ROWS_PER_SLICE)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_segments = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "segment"
    )
    return sorted_segments.mapInArrow(audit_partition, _DIGEST_SCHEMA)


class _Segment:
    """Accumulates a segment's formatted text, loss spans and attachments as turns are added."""

    def __init__(self, expansion: TokenExpansion):
        self.chars, self._expansion = 0, expansion
        self._texts = []
        self._loss_spans = []
        self._attachments = []

    def add_turn(self, role: str, parts: list[dict | None] | None) -> None:
        flattener = PartFlattener(self._expansion)
        for part in filter(None, parts or ()):
            parse_part(part).accept(flattener)
        start_marker, end_marker = get_role_markers(role)
        self._write(start_marker if self.chars else BOS_TOKEN + start_marker)
        for piece in flattener.pieces:
            start = self.chars
            if isinstance(piece, Attachment):
                self._attachments.append((*piece, start))
                self._write(PLACEHOLDERS[piece.type])
            elif piece:
                self._write(escape(piece))
                if role == "assistant":
                    self._loss_spans.append((start, self.chars))
        self._write(end_marker)

    def columns(self) -> dict:
        return {
            "formatted": "".join(self._texts),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _write(self, text: str) -> None:
        self._texts.append(text)
        self.chars += len(text)


def _build_segments(
    turns: Iterable[dict], expansion: TokenExpansion, segment_chars: int
) -> Iterator[dict]:
    for (conv_id, section), group in groupby(turns, itemgetter("conv_id", "section")):
        segment_key = {"conv_id": conv_id, "section": section, "segment": 0}
        segment = _Segment(expansion)
        for turn in group:
            if segment.chars >= segment_chars:
                yield segment_key | segment.columns()
                segment_key = segment_key | {"segment": segment_key["segment"] + 1}
                segment = _Segment(expansion)
            segment.add_turn(turn["role"], turn["parts"])
        yield segment_key | segment.columns()


def _batch_segments(segments: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_chars = [], 0
    for segment in segments:
        batch.append(segment)
        if (batch_chars := batch_chars + len(segment["formatted"])) >= _CHARS_PER_BATCH:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _count_tokens(segments: list[dict], encoder: Encoder) -> None:
    texts_by_segment = [
        split_on_control_strings(segment["formatted"]) for segment in segments
    ]
    _, counts = encoder.encode(
        [text.encode() for texts in texts_by_segment for text in texts]
    )
    token_offsets = offsets(counts)[offsets(get_lengths(texts_by_segment))].tolist()
    for segment, texts, start, end in zip(
        segments, texts_by_segment, token_offsets, token_offsets[1:]
    ):
        extra_attachment_tokens = sum(
            tokens - 1 for _, _, tokens, _ in segment["attachments"]
        )
        segment["n_tokens"] = end - start + len(texts) - 1 + extra_attachment_tokens


def _compute_digest(conv_id: int, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"), 0
    )
    for segment in segments:
        formatted = segment["formatted"]
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_hash.update(
                (text := unescape(formatted[span["start"] : span["end"]])).encode()
            )
            counts["loss_chars"] += len(text)
        counts["formatted_chars"] += len(formatted)
        counts["n_attachments"] += len(segment["attachments"])
        counts["n_tokens"] += segment["n_tokens"]
    return counts | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
