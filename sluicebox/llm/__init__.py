"""LLM training corpus preparation: filtering, deduplication, mixing, sharding and encoding.

Nothing else in the library imports this subpackage. Its operators read only the columns listed
in their docstrings, so input tables may have extra columns of any name.
"""
