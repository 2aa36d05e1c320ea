"""What a task remembers from one batch of texts to the next."""

from __future__ import annotations

from collections.abc import Callable


class Memory:
    """Results for what was met lately: once there are ``size`` new entries, those not used since the last time go."""

    def __init__(self, size: int):
        self.size = size
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def find(self, keys: list[bytes], work_out: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """The results for all keys, which differ from each other; those of unknown ones come from ``work_out``."""
        if len(self.recent) >= self.size:
            self.recent, self.older = {}, self.recent
        found = list(map(self.recent.get, keys))
        missing = []
        for i, result in enumerate(found):
            if result is None:
                if (result := self.older.get(keys[i])) is None:
                    missing.append(i)
                else:
                    found[i] = self.recent[keys[i]] = result
        for i, result in zip(missing, work_out([keys[i] for i in missing]), strict=True):
            found[i] = self.recent[keys[i]] = result
        return found
