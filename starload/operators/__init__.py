"""DataFrame operators of the pipeline: wash, star load, extraction, change log, monitoring."""
