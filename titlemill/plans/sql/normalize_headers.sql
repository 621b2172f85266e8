SELECT * FROM header_fields
