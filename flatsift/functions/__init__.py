"""Column expressions that use only built-in Spark functions, so that they benefit from code generation."""
