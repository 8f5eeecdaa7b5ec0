"""End-to-end jobs composed of operators. Jobs that take an output folder are restartable."""
