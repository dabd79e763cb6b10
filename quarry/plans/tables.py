"""Locations of the input tables under a base folder."""

from __future__ import annotations

import os


def table_path(base: str, name: str) -> str:
    """``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")
