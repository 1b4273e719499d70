"""DataFrame-to-DataFrame operators over incident tables."""
