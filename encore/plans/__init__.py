"""Plans: lazy compositions of operators, warehouse builds and the named jobs."""
