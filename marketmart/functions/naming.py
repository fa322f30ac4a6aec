"""Column-name normalisation between the raw and staging layers."""

from __future__ import annotations


def staging_name(raw_name: str) -> str:
    """Lower-case a raw column name and replace each '.' with '_'."""
    return raw_name.lower().replace(".", "_")
