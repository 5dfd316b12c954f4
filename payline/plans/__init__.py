"""Compositions of the operators: the payout cycle stages, the SQL views and
ready-made jobs over a folder of raw tables."""
