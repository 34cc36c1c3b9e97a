"""Distributed training of models built from Gaussian weights and ReLU units."""
