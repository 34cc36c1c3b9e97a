"""Default seed and input vector dimensions for the predefined queries."""

SEED = 42
EMBEDDING_DIM = 64
EXAMPLE_DIM = 16
