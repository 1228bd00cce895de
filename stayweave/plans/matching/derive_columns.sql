SELECT master_id, province_id, name_key, words, street_key FROM ${keyed_masters}
