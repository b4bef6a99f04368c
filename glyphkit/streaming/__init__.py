"""Structured Streaming jobs: image shards and model scores processed as files arrive."""
