"""Words of a text, shared by the operators that compare word sequences."""

from __future__ import annotations

# ASCII letters are lower-cased, ASCII digits and all bytes above 0x7F stay,
# every other ASCII byte separates words.
_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words of ``text`` as UTF-8 bytes; null and empty texts have none."""
    return text.encode("utf-8").translate(_TABLE).split() if text else []
