-- Cleaned listings with price per m2, the exact p33 / p66 cutoffs and the price band
-- (DuckDB dialect) over `clean_listings`.
WITH ratios AS (
    SELECT
        *,
        CASE WHEN surface_covered > 0 THEN price / surface_covered ELSE price / surface_total END AS price_per_m2,
        CASE WHEN surface_total > 0 THEN rooms / surface_total ELSE 0.0 END AS room_density,
        CASE WHEN price > 0 THEN expenses / price ELSE 0.0 END AS expenses_ratio
    FROM clean_listings
),
cuts AS (
    SELECT quantile_cont(price_per_m2, 0.33) AS p33, quantile_cont(price_per_m2, 0.66) AS p66 FROM ratios
)
SELECT
    ratios.*,
    p33,
    p66,
    CASE WHEN price_per_m2 <= p33 THEN 'BARATO' WHEN price_per_m2 <= p66 THEN 'REGULAR' ELSE 'CARO' END AS label
FROM ratios, cuts
