"""Operations that turn a raw text corpus into training data for language models.

Each module holds one operator with an interface of its own; ``queries`` applies
them to the tables of a data folder. Nothing outside this package imports it.
"""
