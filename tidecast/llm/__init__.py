"""Prepare text corpora for language-model training: filter, deduplicate, clean, format and mix.

Nothing else in the library depends on this package. ``queries`` has one entry point per operator.
"""
