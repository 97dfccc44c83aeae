"""Reusable DataFrame operators: dedup, Word extraction, embedding, search, index, generation."""
