"""Semantic layer: resolves business terms and analyst questions against the star schema using one declarative model."""
