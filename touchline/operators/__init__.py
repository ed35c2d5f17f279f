"""Storage-agnostic DataFrame transformations.

Operators that require *stored* (materialised) input read it more than once: pass a table or a checkpoint.
"""
