-- Each per-row repair step over valid-price listings (DuckDB): filled, clipped,
-- cross-filled, estimated and reconciled values side by side.
SELECT
    row_id,
    price,
    surface_covered AS raw_covered,
    surface_total AS raw_total,
    floor AS raw_floor,
    rooms AS raw_rooms,
    expenses AS raw_expenses,
    coalesce(floor, 0.0) AS floor,
    coalesce(rooms, 1.0) AS filled_rooms,
    greatest(coalesce(rooms, 1.0), 1.0) AS rooms,
    coalesce(expenses, 0.0) AS expenses,
    coalesce(surface_covered, surface_total) AS crossed_covered,
    coalesce(surface_total, surface_covered) AS crossed_total,
    coalesce(surface_covered, surface_total, greatest(coalesce(rooms, 1.0), 1.0) * 30) AS estimated_covered,
    coalesce(surface_total, surface_covered, greatest(coalesce(rooms, 1.0), 1.0) * 30) AS estimated_total,
    neighborhood,
    property_type
FROM listing_columns
WHERE price IS NOT NULL AND price > 0
