SELECT id, generate_subscripts(suggest, 1)::INT AS position, unnest(suggest, recursive := true)
FROM ${build_catalog}
