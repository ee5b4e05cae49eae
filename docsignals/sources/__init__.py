"""Sources and sinks: table readers, file scans, CSV exchange and versioned snapshots."""
