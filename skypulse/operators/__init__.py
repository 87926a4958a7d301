"""DataFrame -> DataFrame building blocks: ordered windows, reports, models."""
