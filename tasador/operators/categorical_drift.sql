-- Total variation distance between training and test shares of each category (DuckDB);
-- category texts stand for their codes (one code per text, NULL as 'nan').
SELECT 'neighborhood' AS "column", 0.5 * sum(abs(coalesce(p, 0) - coalesce(q, 0))) AS drift, 0.5 * sum(abs(coalesce(p, 0) - coalesce(q, 0))) > 0.2 AS flagged FROM (
    SELECT v, count(*) FILTER (WHERE NOT is_test) / sum(count(*) FILTER (WHERE NOT is_test)) OVER () AS p,
           count(*) FILTER (WHERE is_test) / sum(count(*) FILTER (WHERE is_test)) OVER () AS q
    FROM (SELECT coalesce(neighborhood, 'nan') AS v, is_test FROM labelled_listings JOIN (SELECT row_id, is_test FROM split_rows) AS split_flags USING (row_id)) AS t GROUP BY v
) AS shares
UNION ALL
SELECT 'property_type' AS "column", 0.5 * sum(abs(coalesce(p, 0) - coalesce(q, 0))) AS drift, 0.5 * sum(abs(coalesce(p, 0) - coalesce(q, 0))) > 0.2 AS flagged FROM (
    SELECT v, count(*) FILTER (WHERE NOT is_test) / sum(count(*) FILTER (WHERE NOT is_test)) OVER () AS p,
           count(*) FILTER (WHERE is_test) / sum(count(*) FILTER (WHERE is_test)) OVER () AS q
    FROM (SELECT coalesce(property_type, 'nan') AS v, is_test FROM labelled_listings JOIN (SELECT row_id, is_test FROM split_rows) AS split_flags USING (row_id)) AS t GROUP BY v
) AS shares
