"""DataFrame-to-DataFrame operators of the daily feed rules."""
