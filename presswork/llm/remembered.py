"""Results that a worker remembers."""

from __future__ import annotations

from collections.abc import Callable, Hashable

# Longer texts are too rare to be worth the memory.
LONGEST = 64


class Remembered(dict):
    """``remembered[key]`` is ``make(key)``, made once for keys in recent use.

    Holds at most two generations of ``size`` results. When the younger is full,
    it replaces the older, whose results come back if they are asked for again.
    """

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def forget(self) -> None:
        """Drop all results; they are made again when they are asked for."""
        self.clear()
        self.older = {}

    def __missing__(self, key: Hashable):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if isinstance(key, str) and len(key) > LONGEST:
            return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
