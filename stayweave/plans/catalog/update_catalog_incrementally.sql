-- However the rows are divided into batches, the result is that of one full build.
SELECT * FROM ${build_catalog}
