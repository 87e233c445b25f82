-- The same values, with the fields that are JSON strings as plain text.
SELECT *,
       map_from_entries(list_transform(
           list_filter(map_entries(fields), lambda field: json_type(field.value) = 'VARCHAR'),
           lambda field: (field.key, field.value ->> '$'))) AS strings
FROM json_values
