"""Declarative rollup configuration: definitions, measures and built-in presets."""
