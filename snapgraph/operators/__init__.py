"""DataFrame-to-DataFrame operators over snapshot graphs and the side tables."""
