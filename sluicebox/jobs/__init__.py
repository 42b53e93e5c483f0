"""Job entry points. Each takes input and output locations and runs one job end to end."""
