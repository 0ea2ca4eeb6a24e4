SELECT file_path, len(header)::INT AS n_columns,
       len([name FOR name IN expected IF NOT list_contains(header, name)])::INT AS n_missing,
       len([name FOR name IN header IF NOT list_contains(expected, name)])::INT AS n_unknown,
       header = expected AS in_order,
       len([line FOR line IN lines[2:] IF line <> '']) AS n_lines,
       len([line FOR line IN lines[2:] IF line <> '' AND len(string_split(line, ',')) <> len(header)]) AS n_ragged
FROM split_files,
     (SELECT ['stationcode', 'longitude', 'latitude'] || list(file_label ORDER BY position) AS expected FROM measures)
