-- An export reads back as the table itself.
SELECT * FROM line_event
