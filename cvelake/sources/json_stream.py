"""A streaming JSON parser whose memory use scales with the largest item rather than the document size."""

import json
import re
from collections.abc import Iterator
from typing import TextIO

READ_CHUNK_CHARS = 1 << 18

_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")
# A truncated number, literal or escape sequence misparses within this many characters of the end of the buffer.
_LOOKAHEAD = 16


class JsonStream:
    """A pull parser over JSON text. Numbers are returned as strings, and invalid JSON raises `ValueError`."""

    def __init__(self, source: TextIO, read_characters: int = READ_CHUNK_CHARS) -> None:
        self._source = source
        self._read_characters = read_characters
        self._decoder = json.JSONDecoder(parse_int=str, parse_float=str)
        self._text, self._at = "", 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE_RE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def value(self) -> object:
        """Parse and return the next complete value."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                may_be_truncated = error.pos + _LOOKAHEAD > len(
                    self._text
                ) or error.msg.startswith("Unterminated")
                if not (may_be_truncated and self._read_more()):
                    raise
            else:
                if end + _LOOKAHEAD <= len(self._text) or not self._read_more():
                    self._at = end
                    return value

    def elements(self) -> Iterator[object]:
        """Iterate over the elements of the next array."""
        return (self.value() for _ in self._entries("[", "]"))

    def keys(self) -> Iterator[str]:
        """Iterate over the keys of the next object. The caller must consume each key's value before advancing."""
        for _ in self._entries("{", "}"):
            if self.peek() != '"':
                raise ValueError("a JSON key must be a string")
            key = self.value()
            self.expect(":")
            yield key

    def expect(self, character: str) -> None:
        """Consume `character` or raise `ValueError`. An empty string matches EOF."""
        if (found := self.peek()) != character:
            raise ValueError(
                f"found {found or 'the end'} in JSON where {character or 'the end'} belongs"
            )
        self._at += len(character)

    def _entries(self, opening: str, closing: str) -> Iterator[None]:
        self.expect(opening)
        if self.peek() != closing:
            yield
            while self.peek() == ",":
                self.expect(",")
                yield
        self.expect(closing)

    def _read_more(self) -> bool:
        """Refill the buffer, at least doubling its unread portion so that a long value needs few parse attempts."""
        if chunk := self._source.read(
            max(self._read_characters, len(self._text) - self._at)
        ):
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
