"""Named Parquet tables organized in layers. Commits are atomic: an interrupted job leaves the old or new version."""
