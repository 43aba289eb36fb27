"""Incremental maintenance of the warehouse from insert streams."""
