SELECT *, (SELECT min(id) FROM provinces WHERE name_no_accent = province) AS province_id
FROM ${resolve_aliases}
