-- Listings per price band with their share and the band cutoffs (DuckDB dialect).
SELECT
    label,
    count(*) AS rows,
    count(*) / sum(count(*)) OVER () AS share,
    any_value(p33) AS p33,
    any_value(p66) AS p66
FROM labelled_listings
GROUP BY label
