"""Structured Streaming forms of the jobs: readers, exactly-once sinks, stateful processors."""
