"""Find compressed streams in binary data and decompress them a few megabytes at a time."""

import bz2
import lzma
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import zstandard

# Magic bytes of the compression formats and of a ZIP member.
_CODECS_BY_MAGIC = {
    b"\x1f\x8b\x08": "gzip",
    **dict.fromkeys([b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"], "zlib"),
    b"BZh": "bzip2",
    b"\xfd7zXZ\x00": "xz",
    b"\x5d\x00\x00": "lzma",
    b"\x28\xb5\x2f\xfd": "zstd",
    b"PK\x03\x04": "zip",
}
_MAGIC_PATTERN = re.compile(b"|".join(map(re.escape, _CODECS_BY_MAGIC)))
# ZIP local file header fields: compression method, file name length and extra field length.
_ZIP_HEADER = "<8xH16xHH"
_ZIP_DEFLATE, _ZIP_LZMA = 8, 14

_DECODERS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    **dict.fromkeys(["deflate", "zip"], partial(zlib.decompressobj, -zlib.MAX_WBITS)),
    "bzip2": bz2.BZ2Decompressor,
    **dict.fromkeys(["xz", "lzma"], lzma.LZMADecompressor),
    "zstd": lambda: zstandard.ZstdDecompressor(max_window_size=2**31).decompressobj(),
}
# A corrupt or false-positive header can request more memory than is available.
_DECOMPRESSION_ERRORS = (
    zlib.error,
    OSError,
    lzma.LZMAError,
    zstandard.ZstdError,
    MemoryError,
)
# An input this small expands to at most 8 MB. Codecs with higher ratios are capped at 1 MB per call.
_STEP_BYTES = 256
_CHUNK_BYTES = 1 << 20


def _decompress_chunks(
    decoder, compressed: memoryview, max_length: int
) -> Iterator[bytes]:
    if not hasattr(decoder, "needs_input"):
        yield decoder.decompress(compressed)
        return
    yield (chunk := decoder.decompress(compressed, max_length))
    while len(chunk) == max_length and not decoder.eof:
        yield (chunk := decoder.decompress(b"", max_length))


class CompressedStream:
    """A compressed stream from `start` to `end` that may be `complete`, truncated or corrupt.

    It is decompressed once to find its end and `size`. On corrupt data, decoders discard the output
    of their last input, so that input is retried one byte at a time.
    """

    def __init__(
        self, codec: str, data: bytes, start: int, header: bytes = b""
    ) -> None:
        self.codec = codec
        self.start = start
        self.end = start
        self.complete = False
        self._data = memoryview(data)
        self._header = header
        self._sound_until = len(data)
        self.size = sum(map(len, self.pieces()))
        if self._sound_until < len(data):
            self.size = sum(map(len, self.pieces()))

    def pieces(self) -> Iterator[bytes]:
        """Yield all recoverable data as decompressed chunks."""
        decoder = _DECODERS[self.codec]()
        offset = self.start
        try:
            decoder.decompress(self._header)
            while offset < len(self._data) and not decoder.eof:
                step, max_length = (
                    (_STEP_BYTES, _CHUNK_BYTES)
                    if offset < self._sound_until
                    else (1, 1)
                )
                yield from _decompress_chunks(
                    decoder, self._data[offset : offset + step], max_length
                )
                offset = min(offset + step, len(self._data))
        except _DECOMPRESSION_ERRORS:
            self._sound_until = min(self._sound_until, offset)
        self.complete = decoder.eof
        self.end = offset - len(decoder.unused_data) if decoder.eof else offset


def _stream_from_magic(data: bytes, magic: re.Match) -> CompressedStream | None:
    if (codec := _CODECS_BY_MAGIC[magic[0]]) != "zip":
        return CompressedStream(codec, data, magic.start())
    if (start := magic.start() + struct.calcsize(_ZIP_HEADER)) > len(data):
        return None
    method, *lengths = struct.unpack_from(_ZIP_HEADER, data, magic.start())
    start += sum(lengths)
    if method == _ZIP_LZMA:
        return CompressedStream(
            "lzma", data, start + 9, header=data[start + 4 : start + 9] + b"\xff" * 8
        )
    # Other members are either uncompressed or start with their own codec's magic bytes.
    return CompressedStream(codec, data, start) if method == _ZIP_DEFLATE else None


def find_compressed_streams(
    data: bytes, deflate_offsets: Sequence[int]
) -> Iterator[CompressedStream]:
    """Yield candidate streams. Raw deflate has no header, so it is tried at `deflate_offsets`."""
    search_pos = 0
    while magic := _MAGIC_PATTERN.search(data, search_pos):
        stream = _stream_from_magic(data, magic)
        search_pos = stream.end if stream and stream.complete else magic.start() + 1
        if stream:
            yield stream
    yield from (CompressedStream("deflate", data, offset) for offset in deflate_offsets)
