"""Decode base64 and wide-character text embedded in bytes, tracking source offsets."""

import binascii
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Minimum length of a secret, including its keyword if it has one.
MIN_DECODED_BYTES = 12
# Invisible characters, and the code point offset from ASCII to its full-width forms.
INVISIBLE_CHARS = "\xad\u200b\u200c\u200d\u2060\ufeff"
FULL_WIDTH_SHIFT = 0xFEE0

SpanMap = Callable[[int, int], tuple[int, int]]

_BASE64_CHARS = f"{string.ascii_letters}{string.digits}+/-_\r\n".encode()
_BASE64_MASK_TABLE = bytes.maketrans(_BASE64_CHARS, b"A" * len(_BASE64_CHARS))
# Searching for a literal prefix is much faster than using a counted quantifier.
_BASE64_RUN_PATTERN = re.compile(b"A" * (MIN_DECODED_BYTES * 4 // 3) + rb"A*+={0,2}")
_INDENTATION_PATTERN = re.compile(rb"\n[\t ]+")
_LINE_PATTERN = re.compile(rb"\S+")
_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")

_CODE_UNIT_DTYPES = {
    "utf-16-le": "<u2",
    "utf-16-be": ">u2",
    "utf-32-le": "<u4",
    "utf-32-be": ">u4",
}


class DecodedLayer(NamedTuple):
    """A source region decoded with `codecs`. `source_of` maps decoded spans back to the source.

    `entries` are offsets where nested content may start, such as a headerless compressed stream.
    """

    data: bytes
    codecs: tuple[str, ...]
    source_of: SpanMap
    entries: Sequence[int] = ()


def _map_span_to_lines(
    lines: list[tuple[int, int]], firsts: list[int], skipped: int, start: int, end: int
) -> tuple[int, int]:
    encoded_offsets = skipped + start * 4 // 3, skipped + (end * 4 - 1) // 3
    first, last = (bisect_right(firsts, offset) - 1 for offset in encoded_offsets)
    return lines[first][0], lines[last][1]


def decoded_base64(data: bytes) -> Iterator[DecodedLayer]:
    """Decode each run of standard or URL-safe base64, with any line width and indentation.

    All four alignments are decoded, since unrelated characters may directly precede the payload.
    A decoded span maps back to the full lines of the run that it overlaps.
    """
    unindented = _INDENTATION_PATTERN.sub(lambda match: b"\n" * len(match[0]), data)
    for run in _BASE64_RUN_PATTERN.finditer(unindented.translate(_BASE64_MASK_TABLE)):
        encoded = data[run.start() : run.end()].translate(
            _URL_SAFE_TO_STANDARD, b"=\t\r\n "
        )
        lines = [line.span() for line in _LINE_PATTERN.finditer(data, *run.span())]
        line_offsets = list(
            accumulate((end - start for start, end in lines[:-1]), initial=0)
        )
        for alignment in range(min(4, len(encoded) - MIN_DECODED_BYTES * 4 // 3 + 1)):
            aligned = encoded[alignment:]
            yield DecodedLayer(
                binascii.a2b_base64(
                    (aligned[:-1] if len(aligned) % 4 == 1 else aligned) + b"=="
                ),
                ("base64",),
                partial(_map_span_to_lines, lines, line_offsets, alignment),
                [offset // 4 * 3 for offset in line_offsets if offset % 4 == alignment],
            )


def _map_span_to_code_units(
    places: np.ndarray, width: int, start: int, end: int
) -> tuple[int, int]:
    return int(places[start]), int(places[end - 1]) + width


def _extract_ascii_runs(code_units: np.ndarray) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each sufficiently long ASCII-like run, normalized, with its code unit indices."""
    is_full_width = (code_units > FULL_WIDTH_SHIFT + ord(" ")) & (
        code_units <= FULL_WIDTH_SHIFT + ord("~")
    )
    is_visible = is_full_width | ((code_units >= ord("\t")) & (code_units <= ord("~")))
    if np.count_nonzero(is_visible) < MIN_DECODED_BYTES:
        return
    in_run = np.any(
        [is_visible, *(code_units == ord(char) for char in INVISIBLE_CHARS)], axis=0
    )
    runs = np.flatnonzero(np.diff(in_run, prepend=False, append=False)).reshape(-1, 2)
    for start, end in runs[runs[:, 1] - runs[:, 0] >= MIN_DECODED_BYTES]:
        indices = start + np.flatnonzero(is_visible[start:end])
        normalized = code_units[indices] - FULL_WIDTH_SHIFT * is_full_width[indices]
        yield normalized.astype(np.uint8).tobytes(), indices


def wide_texts(data: bytes) -> Iterator[DecodedLayer]:
    """Decode each ASCII-like run of UTF-16 or UTF-32, in either byte order and at any alignment."""
    if data.count(0) + data.count(0xFF) < MIN_DECODED_BYTES:
        return
    for codec, dtype in _CODE_UNIT_DTYPES.items():
        width = np.dtype(dtype).itemsize
        for alignment in range(width):
            code_units = np.frombuffer(
                data, dtype, (len(data) - alignment) // width, alignment
            )
            for text, indices in _extract_ascii_runs(code_units):
                span_map = partial(
                    _map_span_to_code_units, alignment + width * indices, width
                )
                yield DecodedLayer(text, (codec,), span_map)
