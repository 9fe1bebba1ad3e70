"""Operators that prepare text for training language models, each a Spark job over a document or
vector table. Nothing outside this package depends on it."""
