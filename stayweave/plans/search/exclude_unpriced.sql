SELECT * FROM ${build_catalog} WHERE price <> '0'
