"""Relational operators: table builders, cleaning steps, top-k and rank helpers."""
