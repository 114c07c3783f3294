"""Operators that prepare text, web and chat corpora for model training."""
