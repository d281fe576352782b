"""Sources and sinks: file readers, raw upload lines, versioned datasets, logs."""
