SELECT * EXCLUDE (source) FROM parsed_lines WHERE source = 'lenient'
