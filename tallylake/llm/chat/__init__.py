"""Convert chat event logs to training text with a loss mask."""
