"""Operators that prepare text, chat, vector and web data for training language models."""
