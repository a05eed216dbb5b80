"""Column expressions for cleaning text, numbers, timestamps, JSON, HTML and URLs."""
