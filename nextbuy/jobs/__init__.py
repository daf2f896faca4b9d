"""Entry points that read inputs, apply the operators and commit the result."""
