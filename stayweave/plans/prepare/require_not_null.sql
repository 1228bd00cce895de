SELECT * FROM ${cast_projection} WHERE address IS NOT NULL
