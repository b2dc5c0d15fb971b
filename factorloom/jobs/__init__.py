"""Batch entry points. Each job reads and writes directories, is safe to rerun, and returns a summary report."""

from typing import Any

Report = dict[str, Any]
