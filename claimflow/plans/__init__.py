"""The claims and customer jobs, composed from the generic operators."""
