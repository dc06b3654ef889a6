"""Generic DataFrame transformations that neither depend on specific tables nor write any."""
