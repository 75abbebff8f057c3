"""Reports and reusable DataFrame transformations."""
