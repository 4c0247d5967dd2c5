"""Values that a Python worker builds once and keeps for its later tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

#: Functions reach a worker as copies with globals of their own; only the table of modules outlasts a task.
HOLDER = "_leadlens_worker_cache"


def once_per_worker(name: str, version: str, build: Callable[[], Any]) -> Any:
    """``build()``, or what it gave an earlier task of this worker for the same ``version``.

    Only the latest version under each name is kept.
    """
    kept = vars(sys.modules.setdefault(HOLDER, ModuleType(HOLDER)))
    if name not in kept or kept[name][0] != version:
        kept.pop(name, None)  # free the old value before building the new one
        kept[name] = version, build()
    return kept[name][1]
