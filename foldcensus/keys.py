"""Reversible encoding of arbitrary object keys as file system paths.

Most key segments are stored unchanged. A segment that would allow path traversal, or that is not a
valid file name, is escaped and split into chunks. Leading chunks become nested folders prefixed
with ``%+``, and the final chunk is prefixed with ``%=``.
"""

import re
from urllib.parse import unquote

CONTINUED, FINISHED = "%+", "%="

_MAX_SEGMENT_BYTES = 255
_CHARS_PER_CHUNK = 63
_ESCAPED_SEGMENT_PATTERN = re.compile(r"(?<![^/])(?:%\+[^/]*/)*%=[^/]*")


def escape_segment(segment: str) -> str:
    """Escape a key segment, splitting it into nested path components if it is long."""
    escaped = segment.replace("%", "%25").replace("\0", "%00")
    offsets = range(0, len(escaped) or 1, _CHARS_PER_CHUNK)
    *leading_chunks, last_chunk = (
        escaped[offset : offset + _CHARS_PER_CHUNK] for offset in offsets
    )
    return (
        "".join(f"{CONTINUED}{chunk}/" for chunk in leading_chunks)
        + FINISHED
        + last_chunk
    )


def encode_segment(segment: str, allow_any_length: bool = False) -> str:
    """Escape a segment only if necessary. Set ``allow_any_length`` for object stores."""
    is_safe = (
        segment not in ("", ".", "..")
        and "\0" not in segment
        and not segment.startswith((CONTINUED, FINISHED))
        and (allow_any_length or len(segment.encode()) <= _MAX_SEGMENT_BYTES)
    )
    return segment if is_safe else escape_segment(segment)


def fallback_segment_path(segment: str) -> str:
    """Return an alternative encoding of a segment, used when file and folder names collide."""
    return f"{CONTINUED}/{escape_segment(segment)}"


def path_to_key(path: str) -> str:
    """Decode a relative path back to its original key."""

    def decode_segment(match: re.Match) -> str:
        return unquote(
            "".join(chunk[len(CONTINUED) :] for chunk in match[0].split("/"))
        )

    return _ESCAPED_SEGMENT_PATTERN.sub(decode_segment, path)
