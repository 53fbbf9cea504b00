"""Comparing results as unordered rows."""

from __future__ import annotations


def normalised(rows) -> list[tuple]:
    """Rows as tuples, floats rounded, sorted with NULLs handled."""
    out = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
