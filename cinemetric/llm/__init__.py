"""Operations of a training-data pipeline: deduplication, filters, scans, mixing and token output."""
