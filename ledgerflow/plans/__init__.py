"""Jobs over the stored tables: each reads a root folder and returns a DataFrame."""
