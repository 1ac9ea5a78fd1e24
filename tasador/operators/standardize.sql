-- The nine numeric features scaled with the training rows' mean and population
-- deviation (DuckDB); a constant training column has deviation 1.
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
SELECT row_id,
    (price - price_tm) / CASE WHEN price_tmin = price_tmax OR price_ts = 0 THEN 1.0 ELSE price_ts END AS price,
    (surface_covered - surface_covered_tm) / CASE WHEN surface_covered_tmin = surface_covered_tmax OR surface_covered_ts = 0 THEN 1.0 ELSE surface_covered_ts END AS surface_covered,
    (surface_total - surface_total_tm) / CASE WHEN surface_total_tmin = surface_total_tmax OR surface_total_ts = 0 THEN 1.0 ELSE surface_total_ts END AS surface_total,
    (floor - floor_tm) / CASE WHEN floor_tmin = floor_tmax OR floor_ts = 0 THEN 1.0 ELSE floor_ts END AS floor,
    (rooms - rooms_tm) / CASE WHEN rooms_tmin = rooms_tmax OR rooms_ts = 0 THEN 1.0 ELSE rooms_ts END AS rooms,
    (expenses - expenses_tm) / CASE WHEN expenses_tmin = expenses_tmax OR expenses_ts = 0 THEN 1.0 ELSE expenses_ts END AS expenses,
    (price_per_m2 - price_per_m2_tm) / CASE WHEN price_per_m2_tmin = price_per_m2_tmax OR price_per_m2_ts = 0 THEN 1.0 ELSE price_per_m2_ts END AS price_per_m2,
    (room_density - room_density_tm) / CASE WHEN room_density_tmin = room_density_tmax OR room_density_ts = 0 THEN 1.0 ELSE room_density_ts END AS room_density,
    (expenses_ratio - expenses_ratio_tm) / CASE WHEN expenses_ratio_tmin = expenses_ratio_tmax OR expenses_ratio_ts = 0 THEN 1.0 ELSE expenses_ratio_ts END AS expenses_ratio
FROM labelled_listings, s
