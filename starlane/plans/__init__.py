"""Plans: the flight warehouse as specs over the operators, and its jobs."""
