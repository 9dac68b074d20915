"""Serialize, parse and validate individual WARC records."""

import base64
import hashlib
import re
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from tallyhouse.llm.warc.frames import ArchiveError

# Defined by the WARC standard: version lines, mandatory fields, and additional required fields per record type.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": (
        "warc-target-uri",
        "warc-segment-origin-id",
        "warc-segment-number",
    ),
}
REPEATABLE_FIELDS = ("warc-concurrent-to", "warc-protocol")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

BLANK_LINE = b"\r\n\r\n"

_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_FIELD_PATTERN = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):(.*)", re.DOTALL)


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the content block without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one WARC record, validating its fields, length and digests."""
    header, separator, rest = content.partition(BLANK_LINE)
    if not separator:
        raise ArchiveError("the header doesn't end")
    fields = _parse_header(header)
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length):
        raise ArchiveError(f"Content-Length {length!r} is no number")
    block = rest[: int(length)]
    if rest[int(length) :] != BLANK_LINE:
        raise ArchiveError(
            f"Content-Length is {length}, but the block has {len(rest) - len(BLANK_LINE)} bytes"
        )

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and fields.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise ArchiveError(f"{version[:20]!r} is no WARC version")
    fields: dict[str, str] = {}
    for line in lines:
        if not (field_match := _FIELD_PATTERN.fullmatch(line)):
            raise ArchiveError(f"{line[:40]!r} is no header field")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        if name in fields and name not in REPEATABLE_FIELDS:
            raise ArchiveError(f"the field {name} is repeated")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in MANDATORY_FIELDS + FIELDS_BY_TYPE.get(fields.get("warc-type"), ()):
        if not fields.get(name):
            raise ArchiveError(f"the field {name} is missing")
    try:
        datetime.fromisoformat(fields["warc-date"])
    except ValueError:
        raise ArchiveError(f"WARC-Date {fields['warc-date']!r} is no time") from None
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a digest in hexadecimal or Base32, since crawlers use both. Unknown algorithms are skipped."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"the content doesn't match {name}")
