"""Column expressions for text, timestamps, vectors and display formatting."""
