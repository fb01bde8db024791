"""Folders of the table sets the tests read."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    """Folder of one table set: 'sf0.001', 'sf0.01', 'sf0.1' or the odd-rows set 'odd'."""
    return os.path.join(data_root(), sf)
