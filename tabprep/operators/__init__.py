"""DataFrame-to-DataFrame operators: profiles, distributions, cleaning, encoding, models, metrics."""
