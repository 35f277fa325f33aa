"""DataFrame operators of the ingest path: enrich, validate, de-duplicate,
fingerprint batches, apply the replay overwrite rule and aggregate partials."""
