"""End-to-end jobs composed from operators, and the feature store they share."""
