SELECT address, place FROM ${last_segment} JOIN ${extract_bracketed} USING (segment)
