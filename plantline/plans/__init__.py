"""Jobs: each reads the drop-folder tables from a folder and returns a DataFrame."""
