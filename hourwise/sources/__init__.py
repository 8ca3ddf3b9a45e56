"""Schemas, source readers, warehouse tables and document writers."""

from hourwise.sources.readers import Sources

__all__ = ["Sources"]
