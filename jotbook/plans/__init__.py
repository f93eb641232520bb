"""Jobs: compositions of sources, functions and operators that answer one
question or publish one set of tables. Each takes ``(spark, folder)`` where
``folder`` holds the input tables, and returns a DataFrame."""
