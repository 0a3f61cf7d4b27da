"""End-to-end jobs composed from the operators, one module per subject."""
