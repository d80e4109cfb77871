"""Column-expression building blocks shared by sources, operators and jobs."""
