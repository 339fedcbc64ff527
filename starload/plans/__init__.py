"""Jobs: named queries and loads composed from the operators, each taking input frames or paths."""
