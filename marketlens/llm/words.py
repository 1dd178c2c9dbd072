"""Splitting UTF-8 text into words, byte by byte."""

from __future__ import annotations

#: Lower-cases A-Z and blanks every ASCII character that is no letter or digit.
PLAIN = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters; none for a missing text."""
    return text.translate(PLAIN).split() if text else []
