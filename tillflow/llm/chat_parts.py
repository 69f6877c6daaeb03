"""Typed content parts of a chat turn, and a visitor that flattens them."""

import math
from dataclasses import dataclass, field, fields
from typing import NamedTuple, Protocol

# All part types share one struct schema; fields that a type does not use are null.
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"


class PartVisitor(Protocol):
    def visit_text(self, part: "TextPart") -> None: ...

    def visit_image(self, part: "ImagePart") -> None: ...

    def visit_audio(self, part: "AudioPart") -> None: ...

    def visit_document(self, part: "DocumentPart") -> None: ...


@dataclass(frozen=True)
class TextPart:
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


_PART_TYPES = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


def parse_part(struct: dict) -> TextPart | ImagePart | AudioPart | DocumentPart:
    """Parse a part struct. An unknown or null type falls back to document if it has a URI, otherwise text."""
    part_cls = _PART_TYPES.get(struct.get("type")) or (
        DocumentPart if struct.get("uri") else TextPart
    )
    return part_cls(*(struct.get(part_field.name) for part_field in fields(part_cls)))


@dataclass(frozen=True)
class TokenExpansion:
    """Model-specific settings for counting attachment tokens, with defaults for unknown attachment sizes."""

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    usual_pixels: int = 448
    usual_seconds: float = 30
    usual_pages: int = 1


class Attachment(NamedTuple):
    type: str
    uri: str | None
    tokens: int


@dataclass
class PartFlattener:
    """Flattens a turn's parts into `pieces`: alternating text and attachments, starting and ending with text."""

    expansion: TokenExpansion
    pieces: list[str | Attachment] = field(default_factory=lambda: [""])

    def visit_text(self, part: TextPart) -> None:
        # Concatenate before escaping; otherwise adjacent parts could combine into a control string.
        self.pieces[-1] += part.text or ""

    def visit_image(self, part: ImagePart) -> None:
        dims = (
            _size_or_default(dim, self.expansion.usual_pixels)
            for dim in (part.width, part.height)
        )
        self._attach(
            "image",
            part.uri,
            math.prod(math.ceil(dim / self.expansion.patch_pixels) for dim in dims),
        )

    def visit_audio(self, part: AudioPart) -> None:
        seconds = _size_or_default(part.seconds, self.expansion.usual_seconds)
        self._attach(
            "audio", part.uri, math.ceil(seconds * self.expansion.tokens_per_second)
        )

    def visit_document(self, part: DocumentPart) -> None:
        pages = _size_or_default(part.pages, self.expansion.usual_pages)
        self._attach("document", part.uri, pages * self.expansion.tokens_per_page)

    def _attach(self, attachment_type: str, uri: str | None, tokens: int) -> None:
        self.pieces += Attachment(attachment_type, uri, tokens), ""


def _size_or_default(size: float | None, default: float) -> float:
    return size if size and 0 < size < 2**31 else default
