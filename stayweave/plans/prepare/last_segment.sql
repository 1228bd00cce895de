SELECT address,
       coalesce(list_filter(string_split(stem, ', '), lambda part: part <> '')[-1], '') AS segment
FROM ${cut_suffix}
