-- Canonical, repaired, outlier-trimmed listings (DuckDB dialect) over `listing_columns`.
WITH repaired AS (
    SELECT
        row_id,
        scraped_at,
        price,
        coalesce(surface_covered, surface_total, greatest(coalesce(rooms, 1.0), 1.0) * 30) AS surface_covered,
        greatest(
            coalesce(surface_total, surface_covered, greatest(coalesce(rooms, 1.0), 1.0) * 30),
            coalesce(surface_covered, surface_total, greatest(coalesce(rooms, 1.0), 1.0) * 30)
        ) AS surface_total,
        coalesce(floor, 0.0) AS floor,
        greatest(coalesce(rooms, 1.0), 1.0) AS rooms,
        coalesce(expenses, 0.0) AS expenses,
        neighborhood,
        property_type
    FROM listing_columns
    WHERE price IS NOT NULL AND price > 0
),
surfaced AS (
    SELECT * FROM repaired WHERE surface_covered > 0 AND surface_total > 0
)
SELECT row_id, scraped_at, price, surface_covered, surface_total, floor, rooms, expenses, neighborhood, property_type
FROM surfaced
WHERE price <= (SELECT quantile_cont(price, 0.99) FROM surfaced)
