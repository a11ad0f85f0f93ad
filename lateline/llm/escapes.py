"""Decode nested URL and Unicode escapes one level at a time until none remain.

Bytes are decoded in place and never shifted, so all levels share one mapping to source offsets. New
escapes can only appear around bytes produced by the previous level, so only those are rescanned.
A nested escape such as `%252525...41` therefore takes time linear in its depth. The buffer is copied
once per depth at which a nested escape ends, and n bytes can hold about sqrt(n) distinct depths.
"""

import html
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

from lateline.llm.layers import FULL_WIDTH_SHIFT, INVISIBLE_CHARS, DecodedLayer

# Percent escapes, backslash escapes, character references, full-width and invisible characters.
# "+" is a form-encoded space only next to an escaped "=" or ":"; elsewhere it may be a base64 digit.
_ESCAPE_PATTERN = re.compile(
    rb"%[0-9A-Fa-f]{2}|\\x[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}|\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}"
    rb"""|\\["'/\\nrt]|\+(?=%3[ADad])|\+(?<=%3[ADad]\+)"""
    rb"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon|plus|sol);"
    rb"|\xef(?:\xbc[\x81-\xbf]|\xbd[\x80-\x9e])|\xad(?<=[!-~]\xad)(?=[!-~])|"
    + "|".join(INVISIBLE_CHARS).encode()
)
# Maximum length of an escape, including lookahead and lookbehind.
_MAX_ESCAPE_BYTES = 10
_WHITESPACE_ESCAPES = {b"+": b" ", b"\\n": b"\n", b"\\r": b"\r", b"\\t": b"\t"}

_Escape = tuple[bytes, Sequence[int]]


def _unescape(escape: bytes) -> bytes:
    """Decode one escape. The output is never longer, and code points below 256 become one byte."""
    if escape in _WHITESPACE_ESCAPES:
        return _WHITESPACE_ESCAPES[escape]
    if not escape.isascii():
        character = escape.decode(errors="ignore")
        return (
            b""
            if character in INVISIBLE_CHARS
            else bytes([ord(character) - FULL_WIDTH_SHIFT])
        )
    if len(escape) == 2:
        return escape[1:]
    if escape.startswith(b"&") and not escape.startswith(b"&#"):
        return html.unescape(escape.decode()).encode()
    is_decimal = escape.startswith(b"&#") and escape[2:3].isdigit()
    code = int(escape.strip(b"%\\&#xXuU;"), 10 if is_decimal else 16)
    return (
        bytes([code])
        if code < 256
        else chr(min(code, 0x10FFFF)).encode(errors="replace")
    )


class _SparseByteBuffer:
    """Byte buffer that supports deletion without shifting the remaining bytes."""

    def __init__(self, data: bytes) -> None:
        self._data = bytearray(data)
        self._next: dict[int, int] = {}
        self._previous: dict[int, int] = {}

    def _after(self, pos: int) -> int:
        return self._next.get(pos, pos + 1)

    def _before(self, pos: int) -> int:
        return self._previous.get(pos, pos - 1)

    def replace(self, positions: Sequence[int], replacement: bytes) -> Sequence[int]:
        """Replace the bytes at `positions`.

        Return the positions of the replacement, or the next position if the replacement is empty.
        """
        for pos, byte in zip(positions, replacement):
            self._data[pos] = byte
        left = (
            positions[len(replacement) - 1]
            if replacement
            else self._before(positions[0])
        )
        right = self._after(positions[-1])
        self._next[left], self._previous[right] = right, left
        return positions[: len(replacement)] or [right]

    def escapes_around(self, changed_positions: list[int]) -> Iterator[_Escape]:
        """Yield the escapes near `changed_positions`, which must be sorted."""
        windows = [[]]
        for pos in changed_positions:
            window_end = windows[-1][-1] if windows[-1] else -1
            lookbehind, cursor = [], pos
            while cursor > window_end and len(lookbehind) <= _MAX_ESCAPE_BYTES:
                lookbehind.append(cursor)
                cursor = self._before(cursor)
            if cursor > window_end:
                windows.append([])
            window = windows[-1]
            window += reversed(lookbehind)
            while len(window) <= _MAX_ESCAPE_BYTES or window[-_MAX_ESCAPE_BYTES] <= pos:
                window.append(self._after(window[-1]))
        for window in windows:
            window_bytes = bytes(
                self._data[pos] for pos in window if pos < len(self._data)
            )
            for match in _ESCAPE_PATTERN.finditer(window_bytes):
                yield match[0], window[match.start() : match.end()]

    def holds(self, pos: int) -> bool:
        """Return whether a position returned by `replace` is still in the buffer."""
        return self._after(self._before(pos)) == pos

    def as_decoded(self, codecs: tuple[str, ...]) -> DecodedLayer:
        """Return a snapshot of the buffer as a `DecodedLayer`."""
        starts, segments = [self._after(-1)], []
        for pos in sorted(self._next):
            if pos >= starts[-1]:
                segments.append(self._data[starts[-1] : pos + 1])
                starts.append(self._next[pos])
        offsets = list(accumulate(map(len, segments), initial=0))

        def to_source_offset(decoded_offset: int) -> int:
            segment_index = bisect_right(offsets, decoded_offset) - 1
            return starts[segment_index] + decoded_offset - offsets[segment_index]

        data = b"".join([*segments, self._data[starts[-1] :]])
        return DecodedLayer(
            data,
            codecs,
            lambda start, end: (to_source_offset(start), to_source_offset(end)),
        )


def unescaped_levels(data: bytes) -> Iterator[DecodedLayer]:
    """Yield each decoded level, skipping those whose new bytes all belong to further escapes."""
    escapes = [
        (match[0], range(*match.span())) for match in _ESCAPE_PATTERN.finditer(data)
    ]
    if not escapes:
        return
    buffer, codecs = _SparseByteBuffer(data), []
    while escapes:
        level_codecs = {
            "url" if escape[0] in b"%+" else "unicode" for escape, _ in escapes
        }
        codecs.append("+".join(sorted(level_codecs)))
        changed = [
            pos
            for escape, span in escapes
            for pos in buffer.replace(span, _unescape(escape))
        ]
        changed = list(filter(buffer.holds, changed))
        escapes = list(buffer.escapes_around(changed))
        if not {pos for _, span in escapes for pos in span}.issuperset(changed):
            yield buffer.as_decoded(tuple(codecs))
