"""Operators and jobs that prepare text, vectors and conversations for model training."""
