"""Operators that turn raw pages, documents, dialogues and embeddings into training data.

Each operator reads only the columns listed in its docstring, so extra input columns cannot collide
with the ones it creates. An empty input produces an empty result with the usual schema.
Nothing else in the library imports this package.
"""
