"""DataFrame -> DataFrame operators built on Spark's relational primitives."""
