"""Tokenizing long texts by looking up their distinct pieces."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    A subword tokenizer never merges across certain boundaries. ``piece``
    matches the parts between such boundaries, and ``boundary`` (zero width) a
    place where any text may be cut. ``encode`` maps a list of distinct pieces
    to one value each; the values of a text's pieces, in order, describe the
    whole text. Words repeat, so most pieces are looked up. Strings in ``special``
    are pieces wherever they occur, and the text on either side is cut by itself.
    ``combine`` turns the values of pieces that follow each other into one.

    Two generations of at most ``remembered`` pieces each are held. When the
    younger is full it becomes the older one, and pieces still in use move on.
    About ``block`` characters are handled at once, which bounds memory for very
    long texts.
    """

    def __init__(
        self, piece: str, boundary: str, encode: Callable[[list[str]], Iterable], remembered: int = 500_000, block: int = 1_000_000,
        special: Sequence[str] = (), combine: Callable[[Iterable], object] = list,
    ):
        self.piece, self.boundary = re.compile(piece), re.compile(boundary)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        self.encode, self.remembered, self.block, self.combine = encode, remembered, block, combine
        self.young, self.old = {}, {}

    def blocks(self, text: str) -> Iterator[str]:
        """Cut a text at boundaries into parts of about ``block`` characters."""
        start = 0
        while len(text) - start > self.block and (cut := self.boundary.search(text, start + self.block)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def cut(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """The pieces of a text in order, a block at a time: ``(characters, pieces)``."""
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                yield len(part), [part]
            else:
                yield from ((len(block), self.piece.findall(block)) for block in self.blocks(part))

    def batches(self, texts: Iterable[str]) -> Iterator[list[tuple[int, object]]]:
        """Lists of ``(position of the text, combined values of its next pieces)``, of about a block each."""
        waiting, size = [], 0
        for i, text in enumerate(texts):
            for length, pieces in self.cut(text):
                waiting.append((i, pieces))
                size += length
                if size >= self.block:
                    yield self._values(waiting)
                    waiting, size = [], 0
        if waiting:
            yield self._values(waiting)

    def _values(self, cut: list[tuple[int, list[str]]]) -> list[tuple[int, object]]:
        if len(self.young) > self.remembered:
            self.young, self.old = {}, self.young
        missing = set().union(*(pieces for _, pieces in cut)).difference(self.young)
        known = {p: self.old[p] for p in missing if p in self.old}
        self.young.update(known)
        new = list(missing.difference(known))
        self.young.update(zip(new, self.encode(new)))
        return [(i, self.combine(map(self.young.__getitem__, pieces))) for i, pieces in cut]
