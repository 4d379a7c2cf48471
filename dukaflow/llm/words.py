"""Words of texts as bytes: fast to split and to count."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text that are split at once.
PIECE = 1 << 20


def words(text: bytes, folding: bytes, piece: int = PIECE) -> Iterator[list[bytes]]:
    """The words of a text in UTF-8, some at a time; ``folding`` gives each byte's replacement, a blank between words."""
    folded, start = text.translate(folding), 0
    while start < len(folded):
        end = folded.find(b" ", start + piece)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end
