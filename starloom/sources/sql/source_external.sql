SELECT * EXCLUDE (source) FROM ${records_by_source} WHERE source = 'ext'
