"""Sources and sinks: declared schemas, log ingestion, registry, exports."""
