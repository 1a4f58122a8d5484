"""Reusable relational building blocks that chain with ``DataFrame.transform``."""
