"""Document scoring by cross-entropy difference between a target and a background language model."""
