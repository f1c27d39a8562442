"""Jobs that publish data for downstream consumers: reports, extracts, table layouts and SQL catalog objects."""
