"""Table operators: DataFrame -> DataFrame transforms built from Spark expressions."""
