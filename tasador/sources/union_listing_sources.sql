-- Both listing exports as one canonical table (DuckDB): parsed captures plus the export
-- with NaN and infinite numbers as NULL and missing text markers as NULL.
SELECT 'listing_rows' AS source, listing_id, scraped_at AS captured_at, price, surface_covered, surface_total,
       floor, rooms, expenses, neighborhood, property_type
FROM listing_columns
UNION ALL
SELECT
    'listing_feed' AS source,
    listing_id,
    exported_at AS captured_at,
    CASE WHEN isfinite(price) THEN price END AS price,
    CASE WHEN isfinite(surface_covered) THEN surface_covered END AS surface_covered,
    CASE WHEN isfinite(surface_total) THEN surface_total END AS surface_total,
    CASE WHEN isfinite(floor) THEN floor END AS floor,
    CASE WHEN isfinite(rooms) THEN rooms END AS rooms,
    CASE WHEN isfinite(expenses) THEN expenses END AS expenses,
    CASE WHEN neighborhood = '' OR neighborhood IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
         THEN NULL ELSE neighborhood END AS neighborhood,
    CASE WHEN property_type = '' OR property_type IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
         THEN NULL ELSE property_type END AS property_type
FROM listing_feed
