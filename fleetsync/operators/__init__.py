"""Relational operators: decoding, filters, dedup, watermarks, merge, versions."""
