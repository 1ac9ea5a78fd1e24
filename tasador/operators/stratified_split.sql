-- Seeded exact stratified 80/20 split of the labelled listings (DuckDB): ceil(0.2 n) test
-- rows shared by largest remainder (ties to the earlier class), the first rows of each
-- class in md5('42:split:<row_id>') order are the test side.
WITH lab AS (SELECT row_id, label FROM labelled_listings),
counts AS (SELECT label, count(*) AS n FROM lab GROUP BY label),
tot AS (SELECT sum(n) AS total, CAST(ceil(sum(n) * 0.2) AS BIGINT) AS test FROM counts),
base AS (
    SELECT label, (test * n) // total AS q, (test * n) % total AS rem,
           CASE label WHEN 'BARATO' THEN 0 WHEN 'CARO' THEN 1 ELSE 2 END AS o
    FROM counts, tot
),
extra AS (SELECT label, row_number() OVER (ORDER BY rem DESC, o) AS rk FROM base),
quota AS (
    SELECT b.label,
           b.q + CASE WHEN e.rk <= (SELECT test FROM tot) - (SELECT sum(q) FROM base) THEN 1 ELSE 0 END AS quota
    FROM base b JOIN extra e USING (label)
),
ranked AS (
    SELECT row_id, label,
           row_number() OVER (PARTITION BY label ORDER BY md5('42:split:' || CAST(row_id AS VARCHAR)), row_id) AS rn
    FROM lab
)
SELECT row_id, label, rn <= quota AS is_test FROM ranked JOIN quota USING (label)
