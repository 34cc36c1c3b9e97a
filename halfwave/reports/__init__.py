"""Aggregate statistics on random samples and on the ReLU activations of stored vectors."""
