"""Incrementally track hot heats (skewed keys) in a growing log without recounting files."""

import json
from collections import Counter
from dataclasses import replace

from heatfeat.operators.skew import MAX_HOT_KEYS, HotKeys
from heatfeat.shop import Shop
from heatfeat.sources.storage import SharedPath

# Spark evaluates filters on this expression during file listing, so pruned files are never opened.
_FILE_MTIME_EXPR = "unix_micros(_metadata.file_modification_time)"

# A known heat is re-sliced only when its new row count exceeds this multiple of the recorded count.
_MAX_GROWTH_FACTOR = 2


class HotHeatTracker:
    """Tracks heats that were hot keys in any increment of a log, saving state in ``state_dir``.

    New files are detected by modification time. A file that arrives with an old timestamp is not
    counted, which can slow down its micro-batch but does not affect results.
    """

    def __init__(self, data_dir: str, entity: str, state_dir: SharedPath):
        self._data_dir = data_dir
        self._log = entity
        self._folder = state_dir
        path = state_dir.last_numbered()
        state = (
            json.loads(path.read_text())
            if path.exists()
            else {"until": -1, "sizes": []}
        )
        self._until = self._saved_until = state["until"]
        self._sizes = Counter(dict(state["sizes"]))
        self.has_news = False

    def look(self) -> bool:
        """Scan new files and return whether the last :meth:`hot_heats` result is stale."""
        hot_keys = self._stored()
        new_rows_df = hot_keys.rows.where(f"{_FILE_MTIME_EXPR} > {self._until}")
        (max_mtime,) = new_rows_df.selectExpr(f"max({_FILE_MTIME_EXPR})").first()
        if max_mtime is not None:
            new_sizes = replace(hot_keys, rows=new_rows_df).sizes
            old_sizes = self._sizes
            updates = {
                key: size
                for key, size in new_sizes.items()
                if size > _MAX_GROWTH_FACTOR * old_sizes[key]
            }
            self._sizes = Counter(
                dict((old_sizes | Counter(updates)).most_common(MAX_HOT_KEYS))
            )
            self._until, self.has_news = (
                max_mtime,
                self.has_news or self._sizes != old_sizes,
            )
        return self.has_news

    def hot_heats(self) -> HotKeys:
        """Refresh and save the state, then return the heats a new query plan should split."""
        self.look()
        if self._until > self._saved_until:
            state_json = json.dumps(
                {"until": self._until, "sizes": list(self._sizes.items())}
            )
            self._folder.next_numbered().publish_once(
                lambda file: file.write_text(state_json)
            )
        self._saved_until, self.has_news = self._until, False
        return replace(self._stored(), known=dict(self._sizes))

    def _stored(self) -> HotKeys:
        return Shop.from_folder(self._folder.spark, self._data_dir).hot_heats(self._log)
