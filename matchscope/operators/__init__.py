"""DataFrame -> DataFrame operators for match telemetry."""
