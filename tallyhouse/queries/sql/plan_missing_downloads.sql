SELECT * FROM {{catalog_offered_files}} WHERE file_name NOT IN (SELECT file_path FROM data_files)
