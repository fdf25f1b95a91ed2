"""DataFrame transformations that reshape, score and rank race records."""
