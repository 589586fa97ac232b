"""Column -> Column helpers.  All are built-in Spark expressions, so they
run inside the JVM and, where Spark allows, inside whole-stage codegen."""
