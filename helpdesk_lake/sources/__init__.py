"""Sources and sinks: export readers, the calendar spine and table writers."""
