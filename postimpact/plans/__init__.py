"""Jobs: each function takes a SparkSession and the folder holding the input tables,
reads what it needs, runs the operators and returns the result DataFrame (writing
tables where the job's output is a table)."""
