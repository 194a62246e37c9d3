"""End-to-end jobs: each reads the donor tables from a folder and returns a DataFrame."""
