"""Helpers for functions that read whole texts inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def each_text(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null is an empty text.

    Texts are taken out one at a time, so a batch never exists as Python
    objects all at once.
    """
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


class WordTable:
    """Remembers what a function made of each word, for a bounded number of words.

    Words repeat across documents and tasks, so each Python worker works out a
    word once and then looks it up. The table holds two generations: when the
    newer one is full it becomes the older one and the former older one is
    dropped. Words still in use move to the newer generation when met again.
    """

    def __init__(self, make: Callable[[list[bytes]], list], size: int = 250_000):
        self.make, self.size = make, size
        self.new: dict[bytes, object] = {}
        self.old: dict[bytes, object] = {}

    def __call__(self, words: list[bytes]) -> list:
        distinct = set(words)
        missing = distinct.difference(self.new)
        if missing:
            old = self.old
            unknown = [w for w in missing if w not in old]
            fresh = dict(zip(unknown, self.make(unknown)))
            if len(fresh) < len(missing):
                fresh.update((w, old[w]) for w in missing if w in old)
            if len(self.new) + len(fresh) > self.size:
                fresh.update((w, self.new[w]) for w in distinct - missing)
                self.old, self.new = self.new, fresh
            else:
                self.new.update(fresh)
        return list(map(self.new.get, words))
