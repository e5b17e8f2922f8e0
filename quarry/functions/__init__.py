"""Column expressions. All of them are built-in Spark functions, so they run in generated code."""
