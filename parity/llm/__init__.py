"""Operators that turn a corpus of documents, chats and embeddings into training data.

Every operator is a function from DataFrames to DataFrames; ``parity.llm.queries`` applies
each to the whole tables of a data folder.
"""
