"""Near-duplicate clustering using an exact Jaccard similarity join on word n-grams."""
