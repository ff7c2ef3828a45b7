SELECT f.parent_object_id, f.referenced_object_id, string_agg('[' || c.name || ']', ', ' ORDER BY c.name COLLATE "C") AS columns
FROM foreign_key_columns f JOIN catalog_columns c ON c.object_id = f.referenced_object_id AND c.column_id = f.referenced_column_id GROUP BY 1, 2
