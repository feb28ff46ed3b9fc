"""Storage for intermediate results and the tables that jobs maintain."""
