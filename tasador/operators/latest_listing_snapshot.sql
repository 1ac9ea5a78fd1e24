-- Most recent capture of each listing across both exports, with its capture count (DuckDB).
SELECT listing_id, source, captured_at, price, surface_covered, surface_total, floor, rooms, expenses,
       neighborhood, property_type, captures
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY listing_id ORDER BY captured_at DESC, source DESC) AS rn,
           count(*) OVER (PARTITION BY listing_id) AS captures
    FROM union_listing_sources
) AS ranked
WHERE rn = 1
