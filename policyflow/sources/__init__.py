"""Sources and sinks: policy tables, CSV export files kept as lines, the
event topic (Kafka or an offline folder) and the writers of the jobs."""
