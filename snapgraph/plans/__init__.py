"""Jobs: the compute / report pipelines and one function per named query."""
