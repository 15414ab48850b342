"""Sources and sinks: declared schemas, table readers, the Arrow IPC source, folder resolution,
validated ingestion and prediction/merge sinks."""
