"""Run an external domain search program over structure files."""
