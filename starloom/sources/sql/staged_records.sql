SELECT DISTINCT * EXCLUDE (source) FROM ${records_by_source}
