"""Models trained on the reports: running times, crowding, stop types, anomalous runs and path matching."""
