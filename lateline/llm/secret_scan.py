"""Detect and redact credentials, including those inside nested encodings.

The worklist starts with the document. Each layer is scanned and its decodable content is added to
the worklist until no new layers remain. Layers are deduplicated by content and position to break
cycles. Matches are mapped back through the layers to code point offsets in the document.

Layer depth and size are unlimited, so runtime grows with the total decoded bytes. Memory does not:
traversal is depth-first, and decompressed data is streamed in overlapping windows.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when
from xxhash import xxh3_128_digest

from lateline.llm.batches import text_udf
from lateline.llm.corpus import text_or_empty
from lateline.llm.escapes import unescaped_levels
from lateline.llm.layers import MIN_DECODED_BYTES, SpanMap, decoded_base64, wide_texts
from lateline.llm.unpacking import CompressedStream, find_compressed_streams

# Secret kind -> (pattern whose last group captures the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            rb"""(?=[apst])(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            rb"([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f]{24,})"), 24),
}
ENCODED_PREFIX = "encoded_"
KINDS = [*PATTERNS, *(ENCODED_PREFIX + kind for kind in PATTERNS)]
DECODERS = unescaped_levels, decoded_base64, wide_texts

# The number of new bytes per window, and the overlap with the previous window.
WINDOW_BYTES = 4 * 1024 * 1024
OVERLAP_BYTES = 256 * 1024
# Data that is not raw deflate fails to decode well before this many bytes have been read.
_MIN_CONFIDENT_DEFLATE_BYTES = 128

_OFFSET_FIELDS = {"start": pa.int64(), "end": pa.int64()}
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_OFFSET_FIELDS, "codecs": pa.list_(pa.string())})
)


class SecretSpan(NamedTuple):
    """The location of a secret in a document, with its encodings listed outermost first."""

    kind: str
    start: int
    end: int
    codecs: list[str]


@dataclass
class _ScanWindow:
    """Scan state for the document, or for a decompressed window of the stream at `span` in it.

    `resume_at` is the start offset of the next window, if any. `seen` tracks the layers already
    decoded from this window.
    """

    span: tuple[int, int] | None = None
    resume_at: int | None = None
    seen: set[tuple] = field(default_factory=set)


@dataclass(frozen=True)
class _DecodedLayer:
    data: bytes
    window: _ScanWindow
    codecs: tuple[str, ...] = ()
    entries: Sequence[int] = ()
    # Span maps from this layer out to its window. Few are needed, as all escape levels share one.
    maps: tuple[SpanMap, ...] = ()
    # The escape decoder yields every nesting level itself, so it is not rerun on its own output.
    is_unescaped: bool = False

    def in_window(self, start: int, end: int) -> tuple[int, int]:
        for span_map in self.maps:
            start, end = span_map(start, end)
        return start, end

    def in_document(self, start: int, end: int) -> tuple[int, int]:
        return self.window.span or self.in_window(start, end)

    def decoded(self) -> Iterator[Self]:
        for decode in DECODERS:
            is_escape_decoder = decode is unescaped_levels
            for result in (
                () if is_escape_decoder and self.is_unescaped else decode(self.data)
            ):
                codecs = self.codecs + result.codecs
                maps = (result.source_of, *self.maps)
                yield _DecodedLayer(
                    result.data,
                    self.window,
                    codecs,
                    result.entries,
                    maps,
                    is_escape_decoder,
                )


def _is_plausible_stream(stream: CompressedStream, layer: _DecodedLayer) -> bool:
    """Return whether a detected stream is worth scanning.

    Arbitrary bytes can briefly parse as raw deflate, so a short deflate stream must end where its
    source does.
    """
    if stream.size < MIN_DECODED_BYTES:
        return False
    if (
        stream.codec != "deflate"
        or stream.end - stream.start >= _MIN_CONFIDENT_DEFLATE_BYTES
    ):
        return True
    if not stream.complete or stream.end == len(layer.data):
        return stream.complete
    return layer.in_window(0, stream.end) != layer.in_window(0, stream.end + 1)


def _defer_to_next_window(stream: CompressedStream, layer: _DecodedLayer) -> bool:
    """If a stream continues into the next window, extend that window to cover it and return True."""
    window = layer.window
    if (
        window.resume_at is None
        or stream.complete
        or stream.end < len(layer.data) - MIN_DECODED_BYTES
    ):
        return False
    start, end = layer.in_window(stream.start, stream.end)
    if overlaps_next := end > window.resume_at:
        window.resume_at = min(window.resume_at, start)
    return overlaps_next


def _iter_decompressed_windows(
    stream: CompressedStream,
    layer: _DecodedLayer,
    seen_windows: dict[tuple, _ScanWindow],
) -> Iterator[_DecodedLayer]:
    """Yield a stream's unseen windows. Each must be fully processed before requesting the next."""
    span = layer.in_document(stream.start, stream.end)
    codecs = (*layer.codecs, stream.codec)
    buffer, flush_size = bytearray(), WINDOW_BYTES
    for chunk in chain(stream.pieces(), [None]):
        buffer += chunk or b""
        if (is_last := chunk is None) or len(buffer) >= flush_size:
            window = _ScanWindow(span, None if is_last else len(buffer) - OVERLAP_BYTES)
            cached_window = seen_windows.setdefault(
                (xxh3_128_digest(buffer), span, is_last), window
            )
            if cached_window is window:
                yield _DecodedLayer(bytes(buffer), window, codecs, entries=[0])
            del buffer[: cached_window.resume_at]
            flush_size = len(buffer) + max(len(buffer), WINDOW_BYTES)


def _iter_inner_layers(
    layer: _DecodedLayer, seen_windows: dict[tuple, _ScanWindow]
) -> Iterator[_DecodedLayer]:
    masked_data = bytearray(layer.data)
    for stream in (
        find_compressed_streams(layer.data, layer.entries) if layer.codecs else ()
    ):
        if not _defer_to_next_window(stream, layer) and _is_plausible_stream(
            stream, layer
        ):
            yield from _iter_decompressed_windows(stream, layer, seen_windows)
        if stream.complete and stream.codec != "deflate":
            # Mask the compressed bytes so they are not mistaken for escape sequences.
            masked_data[stream.start : stream.end] = b"," * (stream.end - stream.start)
    for inner in replace(layer, data=bytes(masked_data)).decoded():
        if len(inner.data) >= MIN_DECODED_BYTES:
            dedup_key = xxh3_128_digest(inner.data), inner.in_window(0, len(inner.data))
            if dedup_key not in layer.window.seen:
                layer.window.seen.add(dedup_key)
                yield inner


def _iter_all_layers(document: bytes) -> Iterator[_DecodedLayer]:
    worklist = [iter([_DecodedLayer(document, _ScanWindow())])]
    seen_windows = {}
    while worklist:
        if layer := next(worklist[-1], None):
            yield layer
            worklist.append(_iter_inner_layers(layer, seen_windows))
        else:
            worklist.pop()


def find_secrets(text: str, whole_matches: bool = False) -> list[SecretSpan]:
    """Return the secrets in `text`, sorted by start offset and then by `KINDS` order."""
    document, findings = text.encode(), {}
    for layer in _iter_all_layers(document):
        for kind, (pattern, min_length) in PATTERNS.items():
            for match in pattern.finditer(layer.data):
                if match.end(1) - match.start(1) >= min_length:
                    span = match.span(0 if whole_matches else 1)
                    findings.setdefault((kind, *layer.in_document(*span)), layer.codecs)
    if not findings:
        return []

    continuation_offsets = np.flatnonzero(
        np.frombuffer(document, np.uint8) & 0xC0 == 0x80
    )
    spans = []
    covered_until = dict.fromkeys(PATTERNS, 0)
    for kind, start, end in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if not (codecs := findings[kind, start, end]) or end > covered_until[kind]:
            char_offsets = (
                (start, end) - continuation_offsets.searchsorted((start, end))
            ).tolist()
            spans.append(
                SecretSpan(
                    ENCODED_PREFIX + kind if codecs else kind,
                    *char_offsets,
                    list(codecs),
                )
            )
            covered_until[kind] = max(covered_until[kind], end)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _scan(whole_matches: bool, texts: pa.Array) -> pa.Array:
    return pa.array(
        [find_secrets(text, whole_matches) for text in texts.to_pylist()], SPANS_TYPE
    )


def with_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Add a `secrets` column: an array of spans with `kind`, `start`, `end` and `codecs`.

    Offsets are in code points and `end` is exclusive. An assignment's span covers its value, or
    starts at its keyword if `whole_matches` is set. A secret found only after decoding has its kind
    prefixed with `encoded_`, and is omitted if a span of the same kind already covers it. In base64
    its span covers the encoded lines that contain it, and in a compressed stream the entire stream.
    A corrupt stream is scanned up to the point of corruption.

    Null or empty text has no spans. Each text is scanned in full, regardless of length, nesting
    depth or decompressed size. Every input row, including duplicates, produces one output row. An
    existing `secrets` column is replaced.
    """
    scan_udf = text_udf(partial(_scan, whole_matches), SPANS_TYPE)
    return docs.withColumn("secrets", scan_udf(text_or_empty()))


def _redact_text(text: str, placeholder: str) -> str:
    parts, cursor = [], 0
    for span in find_secrets(text):
        if span.start >= cursor:
            parts += text[cursor : span.start], placeholder
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Redact the `with_secrets` spans in `text`, merging overlaps and preserving nulls."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([_redact_text(text, placeholder) for text in texts.to_pylist()])

    redacted = text_udf(redact, pa.string())(text_or_empty())
    return docs.withColumn("text", when(isnotnull("text"), redacted))
