-- Nulls, distinct non-null values and an all-null flag per canonical column (DuckDB).
SELECT 'price' AS "column", count(*) - count(price) AS null_count, count(DISTINCT price) AS distinct_count, count(price) = 0 AS all_null FROM listing_columns
UNION ALL
SELECT 'surface_covered' AS "column", count(*) - count(surface_covered) AS null_count, count(DISTINCT surface_covered) AS distinct_count, count(surface_covered) = 0 AS all_null FROM listing_columns
UNION ALL
SELECT 'surface_total' AS "column", count(*) - count(surface_total) AS null_count, count(DISTINCT surface_total) AS distinct_count, count(surface_total) = 0 AS all_null FROM listing_columns
UNION ALL
SELECT 'floor' AS "column", count(*) - count(floor) AS null_count, count(DISTINCT floor) AS distinct_count, count(floor) = 0 AS all_null FROM listing_columns
UNION ALL
SELECT 'rooms' AS "column", count(*) - count(rooms) AS null_count, count(DISTINCT rooms) AS distinct_count, count(rooms) = 0 AS all_null FROM listing_columns
UNION ALL
SELECT 'expenses' AS "column", count(*) - count(expenses) AS null_count, count(DISTINCT expenses) AS distinct_count, count(expenses) = 0 AS all_null FROM listing_columns
UNION ALL
SELECT 'neighborhood' AS "column", count(*) - count(neighborhood) AS null_count, count(DISTINCT neighborhood) AS distinct_count, count(neighborhood) = 0 AS all_null FROM listing_columns
UNION ALL
SELECT 'property_type' AS "column", count(*) - count(property_type) AS null_count, count(DISTINCT property_type) AS distinct_count, count(property_type) = 0 AS all_null FROM listing_columns
