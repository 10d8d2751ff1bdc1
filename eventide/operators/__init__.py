"""DataFrame -> DataFrame operators: scans, watermarks, windows, joins,
ranking, changelogs, timers, patterns and partitioning."""
