"""Sources and raw sinks: stored objects, payload formats and the API fetch."""
