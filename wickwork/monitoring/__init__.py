"""Health monitoring for brokers and streaming jobs, using metric samples and progress reports."""
