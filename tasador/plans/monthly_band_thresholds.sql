-- Exact p33 / p66 price-per-m2 cutoffs of the cleaned listings per UTC capture month (DuckDB).
SELECT strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS rows,
       quantile_cont(price_per_m2, 0.33) AS p33,
       quantile_cont(price_per_m2, 0.66) AS p66
FROM labelled_listings
GROUP BY 1
