"""Sources and sinks: table readers, metric CSV parsing, the metrics-service
data source and writers for reports and partitioned tables."""
