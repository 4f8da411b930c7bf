"""End-to-end jobs. Each takes a Spark session and the folder holding the source
tables and returns the job's result as a DataFrame. Jobs that write tables
write them as new snapshots below the session's checkpoint folder."""
