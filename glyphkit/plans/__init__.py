"""End-to-end jobs.  Each job takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that write tables or files put them in a
fresh folder below the session's shared folder (``spark.checkpoint.dir``)."""
