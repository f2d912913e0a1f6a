-- The usage types as text.
SELECT * FROM usage_types
