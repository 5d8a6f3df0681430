"""Sources and sinks: raw table readers with explicit schemas, landed
response parsing, and versioned table and snapshot writers."""
