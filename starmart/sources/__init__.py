"""Sources and sinks: export parsing, the landing table and warehouse storage."""
