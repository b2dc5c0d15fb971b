"""Text corpus preparation for language model training: deduplication, filtering, accounting and mixing.

Nothing else in the library depends on this package. Operators may evaluate their input more than once, so it
must be deterministic (for example, a stored table).
"""
