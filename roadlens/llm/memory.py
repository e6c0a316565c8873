"""Memory of Python workers, which live on between tasks beside their executor's heap."""

from __future__ import annotations

from typing import TypeVar

import pyarrow as pa

Result = TypeVar("Result")


def release() -> None:
    """Give memory that was freed back to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def released(result: Result) -> Result:
    """Return ``result`` once what its computation has freed is back with the system."""
    release()
    return result
