"""Operators that prepare a text corpus for language-model training.

Every operator is a function of DataFrames. The text columns of the inputs are
never shortened, sampled or capped; null text counts as empty text.
"""
