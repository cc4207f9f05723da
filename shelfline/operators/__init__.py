"""Reusable distributed operators that handle heavily skewed keys."""
