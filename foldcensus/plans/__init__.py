"""Multi-step jobs that read, transform and publish data."""
