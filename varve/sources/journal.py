"""An append-only log of sequentially numbered records."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from varve.sources.folder import Folder

JournalRecord = dict[str, Any]


class Journal:
    """The JSON records in a folder, as of the time the journal was opened.

    `add` writes the next sequence number and fails if a concurrent writer has already used it. The
    last record is found by binary search, so opening even a long journal is cheap.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        upper = 1
        while not self._is_free(upper - 1):
            upper *= 2
        self._length = bisect_left(
            range(upper), True, upper // 2, upper - 1, key=self._is_free
        )

    def _is_free(self, index: int) -> bool:
        return not self._folder.exists(self._name(index))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> JournalRecord:
        return json.loads(
            self._folder.read_text(self._name(range(self._length)[index]))
        )

    def add(self, record: JournalRecord) -> int:
        self._folder.create_text(self._name(self._length), json.dumps(record))
        self._length += 1
        return self._length - 1

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:010d}.json"
