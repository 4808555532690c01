"""Sources and sinks: raw bulk-file scans, column resolution, stored and published tables, exports."""
