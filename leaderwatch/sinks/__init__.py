"""Writers: week replacement, history append and quarantine tables."""
