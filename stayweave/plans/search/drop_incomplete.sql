SELECT * FROM ${build_catalog} WHERE COLUMNS(*) IS NOT NULL
