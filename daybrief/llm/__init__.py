"""Text corpus preparation for language model training: filtering, deduplication, mixing and export.

The operators are DataFrame transformations; ``queries`` applies each to a data folder. Nothing else in the
library depends on this package. See ``documents`` for how the operators handle edge cases in their input.
"""
