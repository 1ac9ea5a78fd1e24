-- Per neighborhood text (NULL as 'nan'), listings and their split across bands (DuckDB).
SELECT
    coalesce(neighborhood, 'nan') AS neighborhood,
    count(*) AS rows,
    count(*) FILTER (WHERE label = 'BARATO') AS barato,
    count(*) FILTER (WHERE label = 'REGULAR') AS regular,
    count(*) FILTER (WHERE label = 'CARO') AS caro,
    count(*) FILTER (WHERE label = 'CARO') / count(*) AS caro_share
FROM labelled_listings
GROUP BY 1
