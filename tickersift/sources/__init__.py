"""Explicit-schema table readers, corpus views, word resources and sinks."""
