"""Sources and sinks: image shards, run logs, result lines, numbered text lines, submissions, PNG
export and the upserted history table."""
