"""Column-level helpers for paper texts and tokens."""
