"""Data sources and sinks. The readers and writers never delete or overwrite existing files."""
