"""Sources and sinks: table reads with declared schemas, lossless CSV, JSON lines, JDBC."""
