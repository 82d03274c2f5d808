"""Top-k similarity joins over dense vectors, weighted terms and titles."""
