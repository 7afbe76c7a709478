"""DataFrame-to-DataFrame operators of the price workflow."""
