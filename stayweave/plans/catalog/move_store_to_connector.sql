SELECT * FROM ${refresh_catalog}
