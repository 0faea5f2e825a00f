"""DataFrame operators: reports, detections, OCSF mapping, presets and ingest."""
