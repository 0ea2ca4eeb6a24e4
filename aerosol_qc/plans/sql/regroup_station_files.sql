SELECT * EXCLUDE (source) FROM widened WHERE source = 'files'
