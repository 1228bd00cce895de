SELECT * FROM ${extract_province} WHERE place <> 'trung quoc'
