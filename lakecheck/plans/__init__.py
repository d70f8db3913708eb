"""Jobs: the named queries over the employee tables, each a function of a
session and the folder holding the input tables."""
