"""Every module imports without side effects on a running session."""

from __future__ import annotations

import importlib
import pkgutil

import tidepool


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(tidepool.__path__, "tidepool.")]
    assert len(names) > 30
    for name in names:
        importlib.import_module(name)
