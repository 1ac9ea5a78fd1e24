-- Per neighborhood text (NULL as 'nan'), listings and exact median and mean price per m2 (DuckDB).
SELECT
    coalesce(neighborhood, 'nan') AS neighborhood,
    count(*) AS rows,
    quantile_cont(price_per_m2, 0.5) AS median_price_per_m2,
    avg(price_per_m2) AS mean_price_per_m2
FROM labelled_listings
GROUP BY 1
