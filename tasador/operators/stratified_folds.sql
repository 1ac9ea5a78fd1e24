-- Five seeded class-balanced folds (DuckDB): positions run over the classes in class
-- order, each class in md5('42:folds:<row_id>') order, and deal round-robin.
WITH lab AS (SELECT row_id, label FROM labelled_listings),
counts AS (
    SELECT label, count(*) AS n, CASE label WHEN 'BARATO' THEN 0 WHEN 'CARO' THEN 1 ELSE 2 END AS o
    FROM lab GROUP BY label
),
offsets AS (SELECT label, coalesce(sum(n) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
            FROM counts),
ranked AS (
    SELECT row_id, label,
           row_number() OVER (PARTITION BY label ORDER BY md5('42:folds:' || CAST(row_id AS VARCHAR)), row_id) AS rn
    FROM lab
)
SELECT row_id, label, CAST((rn - 1 + off) % 5 AS INTEGER) AS fold FROM ranked JOIN offsets USING (label)
