"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Nothing else in joulecast imports this subpackage. Its operators preserve their input columns,
except that an output column replaces an input column of the same name.
"""
