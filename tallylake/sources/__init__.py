"""Data sources: source declarations, Parquet datasets, the paginated API and the staging area."""
