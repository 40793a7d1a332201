"""Retail business logic as ``DataFrame`` transformations that neither read sources nor write tables."""
