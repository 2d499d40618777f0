"""Bronze and silver dataset definitions: schemas, cleaning, data quality rules and update jobs."""
