-- Count and percentage of cleaned listings per price band (DuckDB).
SELECT label, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM labelled_listings
GROUP BY label
