SELECT * EXCLUDE (source, file_name) FROM parsed_lines WHERE source = 'quoted'
