"""Plans: the stage chain of the line table and the jobs built on it."""
