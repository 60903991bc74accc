"""Customer and order analytics beyond simple aggregation."""
