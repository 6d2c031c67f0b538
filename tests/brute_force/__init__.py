"""Reference implementations that compute expected job output row by row in plain Python, without any library code."""
