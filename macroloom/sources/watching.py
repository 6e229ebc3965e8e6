"""Run callbacks when any process publishes a new version of a watched folder.

Writers in this process notify watchers synchronously, so callbacks finish before the write returns.
A background thread detects commits from other processes within `POLL_SECONDS`.
"""

import logging
import threading
import time
from collections.abc import Callable, Hashable, Sequence

from macroloom.sources.folders import VersionedFolder, Folder

_log = logging.getLogger(__name__)

POLL_SECONDS = 2


class _Watcher:
    def __init__(
        self, folders: Sequence[Folder], callback: Callable[[], object]
    ) -> None:
        self.editions = {
            folder.absolute(): VersionedFolder(folder) for folder in folders
        }
        self._react = callback
        self._seen: list[int] | None = None

    def catch_up(self) -> None:
        current_versions = [
            folder.current_number() for folder in self.editions.values()
        ]
        if current_versions != self._seen:
            self._react()
            self._seen = current_versions


def _poll() -> None:
    while threading.main_thread().is_alive():
        with _lock:
            for key, watcher in _watchers.items():
                try:
                    watcher.catch_up()
                except Exception as error:
                    _log.warning(
                        "%s is out of date until the next attempt: %s", key, error
                    )
        time.sleep(POLL_SECONDS)


_watchers: dict[Hashable, _Watcher] = {}
_lock = threading.RLock()
_poller = threading.Thread(target=_poll, name="macroloom-watcher", daemon=True)


def watch(
    key: Hashable, folders: Sequence[Folder], callback: Callable[[], object]
) -> None:
    """Run ``callback`` now and whenever the folders change, replacing any watcher for ``key``."""
    with _lock:
        watcher = _Watcher(folders, callback)
        watcher.catch_up()
        _watchers[key] = watcher
        if _poller.ident is None:
            _poller.start()


def unwatch(key: Hashable) -> None:
    with _lock:
        _watchers.pop(key, None)


def announce(folder: Folder) -> None:
    """Notify this process's watchers that a folder has a new version."""
    path = folder.absolute()
    with _lock:
        for watcher in _watchers.values():
            if path in watcher.editions:
                watcher.catch_up()
