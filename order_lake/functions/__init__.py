"""Column expressions: every rule here is a built-in Spark expression, so it
stays inside whole-stage code generation and runs wherever the data lives."""
