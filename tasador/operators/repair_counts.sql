-- Values changed by each cleaning repair among listings with a valid price (DuckDB).
SELECT
    count(*) FILTER (WHERE floor IS NULL) AS floor_filled,
    count(*) FILTER (WHERE rooms IS NULL) AS rooms_filled,
    count(*) FILTER (WHERE expenses IS NULL) AS expenses_filled,
    count(*) FILTER (WHERE coalesce(rooms, 1.0) < 1) AS rooms_clipped,
    count(*) FILTER (WHERE surface_covered IS NULL AND surface_total IS NULL) AS surfaces_estimated,
    count(*) FILTER (WHERE surface_covered IS NULL AND surface_total IS NOT NULL) AS covered_from_total,
    count(*) FILTER (
        WHERE coalesce(surface_total, surface_covered, greatest(coalesce(rooms, 1.0), 1.0) * 30)
            < coalesce(surface_covered, surface_total, greatest(coalesce(rooms, 1.0), 1.0) * 30)
    ) AS total_raised
FROM listing_columns
WHERE price IS NOT NULL AND price > 0
