"""What a Python worker remembers about pieces of text, within a number of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: About what one remembered piece costs beside its text and value.
ENTRY_BYTES = 200


class PieceMemory:
    """Works out a value for each distinct piece of text and remembers those met last.

    Frequent words make up most of a corpus, so most values are found here. The memory has two
    generations: when the younger is full it becomes the older, whose pieces move back as they
    are met again. What is rare is forgotten, what is frequent stays, and never more than twice
    ``limit`` bytes and the pieces of one block are held.
    """

    def __init__(self, limit: int) -> None:
        self.limit, self.size = limit, 0
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def learn(self, pieces: Iterable[str], work: Callable[[list[str]], Iterable], weigh: Callable[[object], int] = len) -> dict:
        """The values of at least ``pieces``; ``work`` gives those of unknown ones, in order."""
        if self.size > self.limit:
            self.known, self.older, self.size = {}, self.known, 0
        missing = [piece for piece in pieces if piece not in self.known]
        unknown = [piece for piece in missing if piece not in self.older]
        for piece, value in zip(unknown, work(unknown) if unknown else (), strict=True):
            self.known[piece] = value
        for piece in missing:
            if piece not in self.known:
                self.known[piece] = self.older[piece]
            self.size += ENTRY_BYTES + len(piece) + weigh(self.known[piece])
        return self.known
