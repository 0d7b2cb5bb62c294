"""DataFrame -> DataFrame operators: logs, activity metrics, offsets, search, sales."""
