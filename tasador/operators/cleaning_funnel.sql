-- Rows at the start and after each cleaning filter, with the p99 price cutoff (DuckDB).
WITH repaired AS (
    SELECT
        price,
        coalesce(surface_covered, surface_total, greatest(coalesce(rooms, 1.0), 1.0) * 30) AS covered,
        greatest(
            coalesce(surface_total, surface_covered, greatest(coalesce(rooms, 1.0), 1.0) * 30),
            coalesce(surface_covered, surface_total, greatest(coalesce(rooms, 1.0), 1.0) * 30)
        ) AS total
    FROM listing_columns
),
cut AS (
    SELECT quantile_cont(price, 0.99) AS c FROM repaired WHERE price > 0 AND covered > 0 AND total > 0
)
SELECT
    count(*) AS rows_in,
    count(price) AS after_price_known,
    count(*) FILTER (WHERE price > 0) AS after_price_positive,
    count(*) FILTER (WHERE price > 0 AND covered > 0 AND total > 0) AS after_surface,
    count(*) FILTER (WHERE price > 0 AND covered > 0 AND total > 0 AND price <= (SELECT c FROM cut)) AS after_outliers,
    (SELECT c FROM cut) AS price_cutoff
FROM repaired
