"""A bounded memory of computed values for a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping


class WorkerCache(dict):
    """``cache[key]`` computes a missing value once and keeps it while it is in use.

    ``fixed`` entries always stay. Of the others, the last ``limit`` to ``2 * limit`` used are held: when a
    generation is full it becomes the older one, from which values move on when they are asked for again.

    Keys longer than ``longest`` are not kept: they rarely come again, as where a script has no spaces and a whole line is one
    key, and would take most of the memory.
    """

    def __init__(self, compute: Callable[[Hashable], object], fixed: Mapping = {}, limit: int = 300_000, longest: int = 64):
        super().__init__(fixed)
        self.compute, self.fixed, self.limit, self.longest, self.older = compute, fixed, limit + len(fixed), longest, {}

    def __missing__(self, key):
        if isinstance(key, (str, bytes)) and len(key) > self.longest:
            return self.compute(key)
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
            self.update(self.fixed)
        self[key] = value
        return value
