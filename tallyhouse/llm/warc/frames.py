"""Zstandard framing (RFC 8878), including the leading dictionary frame used by web archives."""

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import zstandard

# Magic numbers for data frames, dictionaries, skippable frames and the skippable frame that stores the dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D

_SKIPPABLE_HEADER_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK = 1


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with either its decompressed content or a decoding error."""

    offset: int
    length: int
    content: bytes | None
    error: str | None = None


def build_skippable_header(magic: int, size: int) -> bytes:
    """Build the header for a skippable frame with a payload of ``size`` bytes."""
    return struct.pack("<II", magic, size)


def decode_frames(chunks: Iterable[bytes], max_bytes: int) -> Iterator[Frame]:
    """Decompress each data frame of a chunked archive independently, using the archive's dictionary if present.

    Other skippable frames are ignored. After corrupt data, decoding resumes at the next frame that can be
    found. A frame that decompresses to more than ``max_bytes`` is reported as an error, not loaded into memory.
    """
    decompressor = zstandard.ZstdDecompressor()
    buffer = _ChunkBuffer(chunks)
    while buffer.has(1):
        offset = buffer.offset
        try:
            frame = buffer[: _peek_frame_size(buffer, max_bytes)]
            if frame.startswith(FRAME_MAGIC):
                yield Frame(
                    offset,
                    len(frame),
                    _decompress_frame(decompressor, frame, max_bytes),
                )
            elif struct.unpack_from("<I", frame)[0] == DICTIONARY_FRAME:
                if offset:
                    raise ArchiveError("a dictionary frame may only come first")
                decompressor = _build_decompressor(
                    frame[_SKIPPABLE_HEADER_BYTES:], max_bytes
                )
            buffer.skip(len(frame))
        except (ArchiveError, zstandard.ZstdError) as error:
            buffer.skip_to_next(FRAME_MAGIC)
            yield Frame(offset, buffer.offset - offset, None, str(error))


class _ChunkBuffer:
    """Lookahead buffer over an archive, starting at ``offset``. Loads chunks lazily and discards skipped bytes."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self.offset = 0
        self._chunks = iter(chunks)
        self._held = bytearray()

    def __getitem__(self, byte_range: slice) -> bytes:
        self.has(byte_range.stop)
        return bytes(self._held[byte_range])

    def has(self, size: int) -> bool:
        while (
            len(self._held) < size and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size

    def skip(self, size: int) -> None:
        del self._held[:size]
        self.offset += size

    def skip_to_next(self, marker: bytes) -> None:
        """Advance at least one byte, stopping at the next ``marker`` or at the end of the stream."""
        self.skip(1)
        while self.has(len(marker)) and marker not in self._held:
            self.skip(len(self._held) - len(marker) + 1)
        position = self._held.find(marker)
        self.skip(position if position >= 0 else len(self._held))


def _peek_frame_size(buffer: _ChunkBuffer, max_bytes: int) -> int:
    """Compute the compressed size of the next frame from its frame and block headers, without consuming it."""
    # Allow for incompressible content growing slightly, but cap the size so a corrupt header can't exhaust memory.
    limit = 2 * (max_bytes + _MAX_FRAME_HEADER_BYTES)
    header = buffer[:_MAX_FRAME_HEADER_BYTES]
    if header.startswith(FRAME_MAGIC):
        end = zstandard.frame_header_size(header)
        is_last_block = False
        while not is_last_block and end <= limit and buffer.has(end):
            block_header = int.from_bytes(buffer[end : end + 3], "little")
            is_last_block = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            end += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else size)
        end += 4 * zstandard.get_frame_parameters(header).has_checksum
    elif int.from_bytes(header[:4], "little") in SKIPPABLE_FRAMES:
        end = _SKIPPABLE_HEADER_BYTES + int.from_bytes(header[4:8], "little")
    else:
        raise ArchiveError("no Zstandard frame starts here")
    if end > limit:
        raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    if not buffer.has(end):
        raise ArchiveError("the archive ends inside a frame")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, max_bytes
        )
    if not dictionary.startswith(DICTIONARY_MAGIC):
        raise ArchiveError("the dictionary frame holds no dictionary")
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
