"""Models trained on the query and usage logs."""
