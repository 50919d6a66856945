"""Operators that turn raw documents into LLM training data; see this package's ``README.md``.

Nothing else in the library depends on this package. Import each operator from its own module, so
that a Python worker loads only the libraries that its task needs.
"""
