"""Text statistics and interpretable quality rules learned from them."""
