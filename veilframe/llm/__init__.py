"""Prepare a text corpus for training a language model: filter, deduplicate, pseudonymize, tokenize and pack it.

The rest of the library does not depend on this package.
"""
