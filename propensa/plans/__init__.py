"""The jobs: each function takes a session and a table folder and returns a DataFrame."""
