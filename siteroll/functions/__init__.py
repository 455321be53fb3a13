"""Column expressions for registry fields. All of them run in the JVM, without UDFs."""
