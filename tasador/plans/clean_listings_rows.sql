-- The cleaned listing rows with the columns the cleaning job returns (DuckDB).
SELECT row_id, price, surface_covered, surface_total, floor, rooms, expenses, neighborhood, property_type
FROM clean_listings
