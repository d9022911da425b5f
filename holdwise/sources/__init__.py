"""Sources and sinks: declared-schema feed readers, catalog loads and file writers."""
