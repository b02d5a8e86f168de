"""Terms inside Arrow batches: runs of letters and digits, A-Z in lower case.

Every character outside ASCII belongs to a term, so no language loses its letters.
"""

from __future__ import annotations

_BYTES = bytes(range(256))
_TABLE = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in _BYTES).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in their order."""
    return text.translate(_TABLE).split()
