-- Standardized mean shift of each unscaled numeric feature between the training and
-- test rows of the split (DuckDB); a zero deviation counts as 1.
WITH s AS (
SELECT
    avg(price) FILTER (WHERE NOT is_test) AS price_tm, stddev_pop(price) FILTER (WHERE NOT is_test) AS price_ts, min(price) FILTER (WHERE NOT is_test) AS price_tmin, max(price) FILTER (WHERE NOT is_test) AS price_tmax, avg(price) FILTER (WHERE is_test) AS price_em,
    avg(surface_covered) FILTER (WHERE NOT is_test) AS surface_covered_tm, stddev_pop(surface_covered) FILTER (WHERE NOT is_test) AS surface_covered_ts, min(surface_covered) FILTER (WHERE NOT is_test) AS surface_covered_tmin, max(surface_covered) FILTER (WHERE NOT is_test) AS surface_covered_tmax, avg(surface_covered) FILTER (WHERE is_test) AS surface_covered_em,
    avg(surface_total) FILTER (WHERE NOT is_test) AS surface_total_tm, stddev_pop(surface_total) FILTER (WHERE NOT is_test) AS surface_total_ts, min(surface_total) FILTER (WHERE NOT is_test) AS surface_total_tmin, max(surface_total) FILTER (WHERE NOT is_test) AS surface_total_tmax, avg(surface_total) FILTER (WHERE is_test) AS surface_total_em,
    avg(floor) FILTER (WHERE NOT is_test) AS floor_tm, stddev_pop(floor) FILTER (WHERE NOT is_test) AS floor_ts, min(floor) FILTER (WHERE NOT is_test) AS floor_tmin, max(floor) FILTER (WHERE NOT is_test) AS floor_tmax, avg(floor) FILTER (WHERE is_test) AS floor_em,
    avg(rooms) FILTER (WHERE NOT is_test) AS rooms_tm, stddev_pop(rooms) FILTER (WHERE NOT is_test) AS rooms_ts, min(rooms) FILTER (WHERE NOT is_test) AS rooms_tmin, max(rooms) FILTER (WHERE NOT is_test) AS rooms_tmax, avg(rooms) FILTER (WHERE is_test) AS rooms_em,
    avg(expenses) FILTER (WHERE NOT is_test) AS expenses_tm, stddev_pop(expenses) FILTER (WHERE NOT is_test) AS expenses_ts, min(expenses) FILTER (WHERE NOT is_test) AS expenses_tmin, max(expenses) FILTER (WHERE NOT is_test) AS expenses_tmax, avg(expenses) FILTER (WHERE is_test) AS expenses_em,
    avg(price_per_m2) FILTER (WHERE NOT is_test) AS price_per_m2_tm, stddev_pop(price_per_m2) FILTER (WHERE NOT is_test) AS price_per_m2_ts, min(price_per_m2) FILTER (WHERE NOT is_test) AS price_per_m2_tmin, max(price_per_m2) FILTER (WHERE NOT is_test) AS price_per_m2_tmax, avg(price_per_m2) FILTER (WHERE is_test) AS price_per_m2_em,
    avg(room_density) FILTER (WHERE NOT is_test) AS room_density_tm, stddev_pop(room_density) FILTER (WHERE NOT is_test) AS room_density_ts, min(room_density) FILTER (WHERE NOT is_test) AS room_density_tmin, max(room_density) FILTER (WHERE NOT is_test) AS room_density_tmax, avg(room_density) FILTER (WHERE is_test) AS room_density_em,
    avg(expenses_ratio) FILTER (WHERE NOT is_test) AS expenses_ratio_tm, stddev_pop(expenses_ratio) FILTER (WHERE NOT is_test) AS expenses_ratio_ts, min(expenses_ratio) FILTER (WHERE NOT is_test) AS expenses_ratio_tmin, max(expenses_ratio) FILTER (WHERE NOT is_test) AS expenses_ratio_tmax, avg(expenses_ratio) FILTER (WHERE is_test) AS expenses_ratio_em
FROM labelled_listings JOIN (SELECT row_id, is_test FROM split_rows) AS split_flags USING (row_id)
)
SELECT 'price' AS "column", abs(price_tm - price_em) / CASE WHEN price_ts = 0 OR price_ts IS NULL THEN 1.0 ELSE price_ts END AS drift, abs(price_tm - price_em) / CASE WHEN price_ts = 0 OR price_ts IS NULL THEN 1.0 ELSE price_ts END > 0.5 AS flagged FROM s
UNION ALL
SELECT 'surface_covered' AS "column", abs(surface_covered_tm - surface_covered_em) / CASE WHEN surface_covered_ts = 0 OR surface_covered_ts IS NULL THEN 1.0 ELSE surface_covered_ts END AS drift, abs(surface_covered_tm - surface_covered_em) / CASE WHEN surface_covered_ts = 0 OR surface_covered_ts IS NULL THEN 1.0 ELSE surface_covered_ts END > 0.5 AS flagged FROM s
UNION ALL
SELECT 'surface_total' AS "column", abs(surface_total_tm - surface_total_em) / CASE WHEN surface_total_ts = 0 OR surface_total_ts IS NULL THEN 1.0 ELSE surface_total_ts END AS drift, abs(surface_total_tm - surface_total_em) / CASE WHEN surface_total_ts = 0 OR surface_total_ts IS NULL THEN 1.0 ELSE surface_total_ts END > 0.5 AS flagged FROM s
UNION ALL
SELECT 'floor' AS "column", abs(floor_tm - floor_em) / CASE WHEN floor_ts = 0 OR floor_ts IS NULL THEN 1.0 ELSE floor_ts END AS drift, abs(floor_tm - floor_em) / CASE WHEN floor_ts = 0 OR floor_ts IS NULL THEN 1.0 ELSE floor_ts END > 0.5 AS flagged FROM s
UNION ALL
SELECT 'rooms' AS "column", abs(rooms_tm - rooms_em) / CASE WHEN rooms_ts = 0 OR rooms_ts IS NULL THEN 1.0 ELSE rooms_ts END AS drift, abs(rooms_tm - rooms_em) / CASE WHEN rooms_ts = 0 OR rooms_ts IS NULL THEN 1.0 ELSE rooms_ts END > 0.5 AS flagged FROM s
UNION ALL
SELECT 'expenses' AS "column", abs(expenses_tm - expenses_em) / CASE WHEN expenses_ts = 0 OR expenses_ts IS NULL THEN 1.0 ELSE expenses_ts END AS drift, abs(expenses_tm - expenses_em) / CASE WHEN expenses_ts = 0 OR expenses_ts IS NULL THEN 1.0 ELSE expenses_ts END > 0.5 AS flagged FROM s
UNION ALL
SELECT 'price_per_m2' AS "column", abs(price_per_m2_tm - price_per_m2_em) / CASE WHEN price_per_m2_ts = 0 OR price_per_m2_ts IS NULL THEN 1.0 ELSE price_per_m2_ts END AS drift, abs(price_per_m2_tm - price_per_m2_em) / CASE WHEN price_per_m2_ts = 0 OR price_per_m2_ts IS NULL THEN 1.0 ELSE price_per_m2_ts END > 0.5 AS flagged FROM s
UNION ALL
SELECT 'room_density' AS "column", abs(room_density_tm - room_density_em) / CASE WHEN room_density_ts = 0 OR room_density_ts IS NULL THEN 1.0 ELSE room_density_ts END AS drift, abs(room_density_tm - room_density_em) / CASE WHEN room_density_ts = 0 OR room_density_ts IS NULL THEN 1.0 ELSE room_density_ts END > 0.5 AS flagged FROM s
UNION ALL
SELECT 'expenses_ratio' AS "column", abs(expenses_ratio_tm - expenses_ratio_em) / CASE WHEN expenses_ratio_ts = 0 OR expenses_ratio_ts IS NULL THEN 1.0 ELSE expenses_ratio_ts END AS drift, abs(expenses_ratio_tm - expenses_ratio_em) / CASE WHEN expenses_ratio_ts = 0 OR expenses_ratio_ts IS NULL THEN 1.0 ELSE expenses_ratio_ts END > 0.5 AS flagged FROM s
