"""Render typed content parts with a chat template, and parse the rendered output.

A turn is rendered as ``<turn>role<content>parts</turn>`` plus a newline, and an attachment as a placeholder such as
``<image/>``. Anything in a role or text that starts like one of these control tokens is escaped with a backslash
after the ``<``. Control tokens in the output therefore always come from the template. All other text is unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from itertools import groupby
from typing import Any

OPEN_TURN = "<turn>"
OPEN_CONTENT = "<content>"
CLOSE_TURN = "</turn>"

_CONTROL_NAME_PATTERN = r"(?=\\*/?(?:turn|content|image|audio|document))"
_TO_ESCAPE = re.compile("<" + _CONTROL_NAME_PATTERN)
_ESCAPED = re.compile(r"<\\" + _CONTROL_NAME_PATTERN)
_TURN_PATTERN = re.compile(
    f"{OPEN_TURN}(.*?){OPEN_CONTENT}(.*?){CLOSE_TURN}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape any control tokens in the text."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs, leaving attachments as placeholders."""
    return (
        (unescape(turn[1]), unescape(turn[2]))
        for turn in _TURN_PATTERN.finditer(formatted)
    )


@dataclass(frozen=True)
class Text:
    """A text part of a turn."""

    text: str | None

    def accept(self, visitor: ChatRenderer) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: ChatRenderer) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment with its duration in seconds."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: ChatRenderer) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment that the model processes page by page."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: ChatRenderer) -> None:
        visitor.visit_document(self)


type Part = Text | Image | Audio | Document

_ATTACHMENT_TYPES = {"image": Image, "audio": Audio, "document": Document}


def parse_parts(records: Iterable[Mapping[str, Any] | None]) -> Iterator[Part]:
    """Parse records into parts based on ``type``. Null records are skipped and unknown types are treated as text.

    Adjacent text parts are merged so a control token split across them cannot bypass escaping.
    """
    for part_cls, group in groupby(
        filter(None, records), lambda record: _ATTACHMENT_TYPES.get(record.get("type"))
    ):
        if part_cls:
            yield from (
                part_cls(*(record.get(field.name) for field in fields(part_cls)))
                for record in group
            )
        else:
            yield Text("".join(record.get("text") or "" for record in group))


@dataclass(frozen=True)
class ChatTemplate:
    """Configures which roles contribute to the loss and how many tokens each placeholder expands to.

    A null, non-positive or non-finite size defaults to one patch, second or page.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    learn_end_of_turn: bool = False
    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 256


def _sanitize_size(value: float | None) -> float:
    return value if value and 0 < value < 2**31 else 1


class ChatRenderer:
    """Visitor that renders turns into a single string while tracking token counts, loss spans and attachments."""

    def __init__(self, template: ChatTemplate, count_tokens: Callable[[str], int]):
        self._template = template
        self._count_tokens = count_tokens
        self._pieces: list[str] = []
        self._length = 0
        self._learning = False
        self.turns = self.tokens = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int, int]] = []

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Render one turn and append it to the output."""
        self._learning = role in self._template.loss_roles
        self._write(OPEN_TURN)
        self._write_text(role, learned=False)
        self._write(OPEN_CONTENT)
        for part in parts:
            part.accept(self)
        self._write(
            CLOSE_TURN, learned=self._learning and self._template.learn_end_of_turn
        )
        self._write_text("\n", learned=False)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        self._write_text(part.text or "", learned=self._learning)

    def visit_image(self, part: Image) -> None:
        patch_size = self._template.image_patch_pixels
        self._attach(
            "image",
            part.uri,
            math.ceil(_sanitize_size(part.width) / patch_size)
            * math.ceil(_sanitize_size(part.height) / patch_size),
        )

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(
                _sanitize_size(part.seconds) * self._template.audio_tokens_per_second
            ),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            math.ceil(_sanitize_size(part.pages))
            * self._template.document_tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, num_tokens: int) -> None:
        self.attachments.append((kind, uri, self._length, self.tokens, num_tokens))
        self._write(f"<{kind}/>", num_tokens)

    def _write_text(self, text: str, learned: bool) -> None:
        escaped = escape(text)
        self._write(escaped, self._count_tokens(escaped), learned)

    def _write(self, segment: str, num_tokens: int = 1, learned: bool = False) -> None:
        if learned and segment:
            self.loss_spans.append((self._length, self._length + len(segment)))
        self._pieces.append(segment)
        self._length += len(segment)
        self.tokens += num_tokens
