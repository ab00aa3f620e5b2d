"""DataFrame -> DataFrame operators: flattening, versioning, reports, audits and quality checks."""
