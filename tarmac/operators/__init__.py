"""DataFrame-in, DataFrame-out operators of the preparation and modelling jobs."""
